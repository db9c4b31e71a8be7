-- uses: document_words
-- Each document's size and its source's target in the training mix. Sources stop in the order of their size per
-- weight. Each in turn is taken to be the first that doesn't, and the highest level that results is the right one.
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM document_words
    GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM document_words JOIN sources ON document_words.source IS NOT DISTINCT FROM sources.source
