"""Small synthetic corpora and shared pure-Python test helpers."""

import random

import xxhash

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key hash salt content node root fingerprint kept keep_id size row draw copies name n "
    "version position lines dropped a b groups group digest index tree leaf proof"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  Two  WORDS ",
    "ÉCOLE İstanbul ΟΔΟΣ Straße ǅ",
    "no\xa0break wide\x85next\x1cfile",
    "é ́ 😀 漢字 \U00020000 \x00 �",
    "it's <|endoftext|> 12,345.6 <s> a\r\nb;\r",
    "x" * 20_000,
    "a very long text of few words " * 12_000,
]


def create_documents_df(spark, rows):
    """Build a documents DataFrame from tuples, adding columns that collide with the operators' internal names."""
    df = create_df(spark, DOCUMENT_SCHEMA, rows)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ri on el mu sa"
) -> str:
    """Generate random text with skewed word frequencies."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def spark_hash(*values):
    """Return Spark's ``xxhash64`` of bytes and 64-bit integers as an unsigned value."""
    hash_value = 42
    for value in values:
        content = (
            value if isinstance(value, bytes) else (value % 2**64).to_bytes(8, "little")
        )
        hash_value = xxhash.xxh64_intdigest(content, hash_value)
    return hash_value


def sort_rows(rows):
    """Sort tuples as ``as_tuples`` does, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def plan_uses_python(df):
    """Return whether a DataFrame's physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
