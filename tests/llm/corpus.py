"""Helpers for building test corpora. All text in these tests is synthetic."""

import random
import re
from itertools import accumulate

from tillhouse.operators.frames import create_small_dataframe

_SYLLABLES = "ka lo mi ren tu sa vé or ni dal ü pe sho gri ña bu".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
][:3000]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  words ",
    "nul\x00 inside\x00\x00 \x00",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "İSTANBUL Straße ǅ ﬁ e\u0301 é",
    "日本語のテキスト。句読点、あり 🙂🙂 \U0010ffff",
    "▁under ▁▁ <s> </s> <unk> <0x41>",
    "a" * 5000,
    "line\n\nline\n \n \nline\r\nline\n",
]


def generate_words(seed, length):
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length
    )


def prose(seed, length=120):
    return " ".join(generate_words(seed, length))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def add_conflicting_columns(df, *names):
    """Add placeholder columns with the given names, plus a few whose names are awkward to reference."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "a.b", "_", "count"))
    )


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
