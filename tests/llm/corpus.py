"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names of the operators' output and intermediate columns, plus some names that need quoting.
COLLIDING_COLUMNS = (
    "key row_key body words word at score kept lines line host node sketch shard slot size lot spans found item span "
    "leaks hits votes count n_words n_tokens piece_ids first _given_0 a.b odd`name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ÉCOLE école İstanbul K ß     x\u0085y\x1cz",
    "😀😀 𝒜 日本語のテキスト \x00 \U0010fffd",
    "it's   we'll 'tis don't'll ''s\n's \t'd  ",
    "1234 5.6 #*$%&|<> ... a\r\na\r\na",
]


def random_text(
    seed: int,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu za",
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(
        spark,
        [
            (doc_id, text, "en", "host", text and len(text) or 0)
            for doc_id, text in enumerate(texts)
        ],
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, a very long text, a duplicate row, and one ID with two texts."""
    return [
        *(
            (doc_id, text, "en", "host", 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (None, None, None, None, None),
        (None, random_text(1, 60), None, None, None),
        (100, random_text(2, 60_000), "en", None, 1),
        (101, random_text(3, 60), "de", "host", 1),
        (101, random_text(3, 60), "de", "host", 1),
        (102, random_text(4, 60), "de", "host", 1),
        (102, random_text(5, 60), "de", "host", 1),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case rows with each of ``COLLIDING_COLUMNS`` added and set to the literal "given"."""
    extra_columns = (
        "'given' AS `" + name.replace("`", "``") + "`" for name in COLLIDING_COLUMNS
    )
    return make_df(spark, edge_case_rows()).selectExpr("*", *extra_columns)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in sorted(df.select("doc_id", name).collect())]
