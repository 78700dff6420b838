"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Its output is
written as Parquet to the shared checkpoint directory and read back as the next stage's input.

Every stage processes texts of any length without truncation, passes through other columns regardless of name,
and returns empty output for empty input. Ids may be null or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbline.llm import queries
from curbline.llm.language_id import filter_by_language, train_language_model
from curbline.llm.mixing import mix_documents
from curbline.llm.near_duplicates import drop_near_duplicates
from curbline.llm.quality import classify_quality, drop_rejected
from curbline.llm.selection import unique_column_name
from curbline.llm.sentence_pieces import encode_pieces
from curbline.operators.scratch import materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of the trusted documents in the same language.

    Null and blank texts are also dropped. Documents exactly at the threshold are kept, as are those in a language
    (including null) with too few trusted documents for a baseline. Duplicate rows are all kept or all dropped.
    """
    return drop_rejected(
        docs, classify_quality(docs, queries.trusted_ids(spark, sf_dir))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not identified as any of the corpus's labelled languages.

    Texts that are null, contain no letters or use an unknown script are dropped. Rows with a null ``lang`` are
    excluded from training but still classified. The minimum score is inclusive, and duplicate rows are all kept
    or all dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates, whose five-word shingles overlap by at least 80%.

    The lowest id is kept (nulls last), and duplicate rows are reduced to one. Null and blank texts never match
    and are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the mix.

    A null source is treated as its own source, and null and blank texts are never sampled. Ties are broken by a
    seeded hash, so reruns are deterministic. Duplicate rows are counted individually and sampled together.
    """
    return mix_documents(
        docs, queries.build_source_weights(docs), queries.MIX_BUDGET, queries.MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, renaming any existing ``ids`` column with an underscore.

    A null text yields null and an empty text yields no ids. Ties between segmentations go to the one with the
    longer last piece, so duplicate rows get the same ids.
    """
    renamed_df = docs.withColumnRenamed("ids", unique_column_name(docs, "ids"))
    return encode_pieces(renamed_df, queries.piece_vocabulary()).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_dedup", deduplicate),
    ("mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
