"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key Key_ bytes size digest seed words at id spans cleaned measures kept n_words statistics label score piece "
    "length offset number start count anchor item_id original payload dotted.name"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate random text unique to the seed, with `words_per_line` words per line (one line by default)."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]
    step = words_per_line or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering null, blank, non-ASCII and very long text, null and duplicate IDs, and duplicate rows."""
    duplicate_text = generate_text(900, 120, 6)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c "),
        (903, "one"),
        (904, duplicate_text),
        (904, duplicate_text),
        (904, generate_text(904, 60, 5)),
        (None, duplicate_text),
        (None, generate_text(905, 60, 5)),
        (None, None),
        (-7, "😀 naïve CAFÉ 中文 \x00nul\x1f\x85 " * 30),
        (2**62, generate_text(906, 30_000, 12)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from the rows, adding a null `lang` column and `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_col: ids, "text": texts})).repartition(3)
    extra_cols = [
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name != id_col
    ]
    return df.select("*", lit(None).cast("string").alias("lang"), *extra_cols)


def read_stored_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
