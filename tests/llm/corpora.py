"""Small test corpora and shared helpers. All generated text is synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi su ten ra no vi".split(),
    "bb": "sch ung ach zer pf eit ö ber".split(),
    "cc": "eau é oux ç ien que ll oi".split(),
}

# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = "key KEY_ size shard slot part tie score ids words word bits listed repeats guess node a.b".split()

_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def generate_text(seed, n_words, lang="aa"):
    """Generate sentences in a synthetic language in which short words are frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 5))))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows():
    """Return (doc_id, text, lang, source) rows with nulls, blanks, a very long text, and duplicate ids and rows."""
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", None),
        (3, " \t\r\n", None, "web"),
        (4, "12 345 !?", "bb", "books"),
        (5, "Ünï 梦 \U0001f600 ▁a\0b  K", None, None),
        (6, generate_text(6, 60_000), "aa", "web"),
        (7, generate_text(7, 40, "bb"), "bb", "books"),
        (7, generate_text(7, 40, "bb"), "bb", "books"),
        (7, generate_text(8, 40, "cc"), "cc", "books"),
        (None, generate_text(7, 40, "bb"), "bb", ""),
        (None, generate_text(9, 30), "aa", ""),
        (None, None, None, None),
        (-(2**63), "one", "aa", "web"),
        (2**63 - 1, "ONE", "aa", "web"),
    ]


def make_skewed_rows(hot_id, count):
    """Return (doc_id, text) rows in which every other row has ``hot_id`` as its id."""
    return [
        (hot_id if i % 2 else i, generate_text(i, 3 + i % 20)) for i in range(count)
    ]


def stream_order(row):
    """Return the sort key that orders a (doc_id, text) row in shards and token files."""
    return row[0] is not None, row[0], zlib.crc32((row[1] or "").encode())


def documents(spark, rows, clashing=False):
    """Create a multi-partition DataFrame with as many of the four document columns as the rows provide."""
    columns = zip(*rows) if rows else [[]] * len(_COLUMN_TYPES)
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(_COLUMN_TYPES.items(), columns)
    }
    extra_arrays = {
        name: pa.array([f"own {name}"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).repartition(3)


def read_sample_documents(sample_dir):
    """Read the sample corpus as a list of dicts."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as plain tuples, in no guaranteed order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
