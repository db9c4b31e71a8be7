-- Each document with its words: the runs between ASCII white space. A null text is empty.
SELECT doc_id, source, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
