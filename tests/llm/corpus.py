"""Small test corpora and reference implementations of shared steps. All texts here are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from sirenway.plain_sql import get_plain_sql
from tests.support.compare import assert_same_tables

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key row rest place node group word count score size tree ids kept copies version bucket content a.b `c` "
    "n_tokens n_chars prediction vector decoded"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  It's they'RE 12345 o'clock...  \n\n\nDone ",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301a ﬁ",
    "a\xa0 b\u2003\u2003c\x85d \x1c\x1f e\u200b\ufeff\x00f",
    "日本語の文章です。空白はない、ここにも。👩\u200d👩\u200d👧 ▁piece",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 3001,
]


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def edited(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words((seed, "new"), num_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[lit("other").alias(name) for name in CLASHING_COLUMNS],
        create_map().alias("tags"),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of null-padded (doc_id, text, lang, source) rows, plus columns operators must tolerate."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    df = with_clashing_columns(spark.createDataFrame(table))
    return df.withColumn("tags", col("tags").cast("map<string, string>")).coalesce(2)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> Counter:
    tokens = split_words((text or "").lower())
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    )


def jaccard(a: Counter, b: Counter) -> float:
    intersection_size = (a & b).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def brute_force_clusters(bags: dict, threshold: float = 0.8) -> dict:
    """Map each key to the smallest key in its connected component, comparing all pairs that share a shingle."""
    keys_by_shingle, candidate_pairs = {}, set()
    for key, bag in bags.items():
        for shingle in bag:
            keys_by_shingle.setdefault(shingle, []).append(key)
    for keys in set(map(tuple, keys_by_shingle.values())):
        candidate_pairs.update(combinations(keys, 2))
    clusters = {key: {key} for key in bags}
    for a, b in candidate_pairs:
        if clusters[a] is not clusters[b] and jaccard(bags[a], bags[b]) >= threshold:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {key: min(cluster) for key, cluster in clusters.items()}


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        assert_same_tables(
            query(spark, data_dir).toArrow(),
            connection.sql(get_plain_sql(query)).to_arrow_table(),
        )
