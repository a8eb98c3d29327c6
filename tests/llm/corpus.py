"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
import string

from forcelake.storage import create_local_df

SYLLABLES = {
    "en": "th ing er wh ly".split(),
    "de": "sch ü ung keit ß".split(),
    "ru": "жи ов ст я".split(),
}
LONG_TEXT = " ".join(f"w{i % 977}x{i % 31}" for i in range(400_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two",
    "  LEADING and trailing \n",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301x \U0001f600\U0001f600 中文没有空格",
    "no\u00a0break\u2003em\u0085next\x1cfield\x00nul",
    "it's we'LL 12345 ... <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> </w>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!",
    "one",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key size score language quality mix ids decoded node root block fingerprint label _row _source".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return with_conflicting_columns(
        create_local_df(spark, zip(ids, texts), "doc_id long, text string").repartition(
            3
        )
    )


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def reference_connected_components(ids, edges) -> dict:
    """Map each node to the smallest ID in its connected component using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in ids}
