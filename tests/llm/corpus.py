"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "ids start length lot path vector distance group score label words document phrase "
    "fingerprint key row nth leader found counts _salt _ways"
).split()
_SYLLABLES = "ba de fi go ku la mé ni po ru sa te vi zo ün ña".split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(parts).rstrip()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Two WORDS"),
    (905, "É é İ KK  nbsp em 😀 中文 \x00nul \x1cfs <|endoftext|>  it's\n\n"),
    (906, "x" * 30_000),
    (907, generate_text("long", 40_000)),
    (908, generate_text("twice", 80)),
    (908, generate_text("twice", 80)),
    (909, generate_text("one id", 70)),
    (909, generate_text("two texts", 70)),
    (None, generate_text("no id", 60)),
    (-(2**63), generate_text("least id", 60)),
]


def documents(spark, rows, **columns):
    """Build a ``(doc_id, text)`` DataFrame with null metadata and names that clash or need quoting."""
    default_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "a.b c"],
            pa.array(["extra"] * len(rows), pa.string()),
        ),
    }
    return spark.createDataFrame(pa.table(default_columns | columns))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
