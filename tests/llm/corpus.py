"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoremill.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "size",
        "row",
        "document",
        "row_hash",
        "cell",
        "fingerprint",
        "kept",
        "label",
    ),
    *(
        "length",
        "offset",
        "digest",
        "spans",
        "language",
        "n_tokens",
        "vector",
        "odd name.`x`",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "the an in er on re at st ou ing ly"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    " ",
    "a",
    "Two words",
    "  leading and   trailing  \n\n x\r\n",
    "naïve Ærøskøbing İstanbul ΟΔΟΣ e\u0301 J\u030c ÷×, 日本語 😀\u00a0x\u2003y\u0085z",
    "<s> </s> <unk> <|endoftext|>x<|ENDOFTEXT|>. ▁▁mark▁ it's don't.'s 12,345.6 \x00\x1f",
    "x" * 70_000,
    generate_text(0, 40_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text, source, lang) DataFrame plus conflicting columns; null-pad short rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string, lang string"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that operators must not confuse with their internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, a duplicate ID with different text and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (4, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_null_safe(tuple(row) for row in df.select(*columns).collect())


def sort_null_safe(rows) -> list:
    """Sort rows by ``repr`` so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)
