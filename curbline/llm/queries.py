"""Queries that run the operators with production settings. Each takes ``(spark, data_dir)``, a directory of tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.expressions import literal, matches
from curbline.llm.hamming_search import find_nearest_codes, sign_code
from curbline.llm.hard_negatives import mine_hard_negatives
from curbline.llm.language_id import identify_languages, train_language_model
from curbline.llm.license_templates import FAMILY_TEMPLATES
from curbline.llm.licenses import scan_licenses
from curbline.llm.merkle import build_manifest
from curbline.llm.minhash import MinHash
from curbline.llm.mixing import plan_mix
from curbline.llm.near_duplicates import find_duplicate_groups
from curbline.llm.neighbours import compare_with_next
from curbline.llm.quality import classify_quality
from curbline.llm.sentence_pieces import PieceVocabulary, decode_pieces, encode_pieces
from curbline.llm.sharding import write_shards
from curbline.llm.token_files import read_token_files, write_token_files
from curbline.llm.tokenizing import resolve_tokenizer_path
from curbline.llm.url_filter import classify_urls, train_url_model
from curbline.llm.url_rules import ALLOW, BLOCK, apply_rules
from curbline.operators.frames import with_columns
from curbline.operators.numbering import number_rows
from curbline.operators.scratch import materialize, create_scratch_folder
from curbline.operators.sizing import repartition_if_small

MIX_BUDGET = 1.5
MAX_EPOCHS = 2
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
IS_ANCHOR = "vec_id % 50 = 0"

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Hostname keywords that indicate advertising, gambling, pornography, drugs or spam.
ABUSE_WORDS = "ads adult bets betting casino escort loans pills poker porn spam viagra warez xxx".split()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def build_source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 5, 2 and 1 round-robin to the sources, sorted by code point with nulls last."""
    sources = with_columns(docs.select("source").distinct(), unnamed="source IS NULL")
    numbered = number_rows(sources, ["unnamed", "source"], "number", first=0)
    return numbered.selectExpr("source", "array(5, 2, 1)[number % 3] AS weight")


def piece_vocabulary() -> PieceVocabulary:
    """Load the SentencePiece vocabulary used to encode the corpus."""
    return PieceVocabulary.from_file(resolve_tokenizer_path(PIECE_MODEL))


def build_labelled_urls(rule_results: DataFrame) -> DataFrame:
    """Label pages that match a rule for training: block if the host has an abuse keyword, else allow if the rule does.

    A rule that blocks a path on one site does not generalize to other sites, so it provides no label.
    """
    is_abusive = matches("host", rf"\b({'|'.join(ABUSE_WORDS)})\b")
    label = f"IF({is_abusive}, '{BLOCK}', nullif(verdict, '{BLOCK}')) AS verdict"
    return rule_results.where("rule IS NOT NULL").selectExpr("url", label)


def equivalent_sql(name: str) -> str:
    """Load the DuckDB SQL that returns the same rows as the named query, for the columns the SQL selects."""
    return files("curbline.llm").joinpath(f"sql/{name}.sql").read_text("utf-8")


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by Hamming distance between sign bits."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = embeddings.select(
        embeddings.vec_id.alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(
        codes, codes.where("id % 20 = 0"), k=10
    ).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles, and flag the one to keep."""
    return find_duplicate_groups(
        read_documents(spark, data_dir), 80, MinHash(shingle_words=4)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licence notices, and report where it mentions the three main licence families."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return with_columns(
        scanned,
        base=f"filter(matches, found -> found.template < {len(FAMILY_TEMPLATES)})",
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, with at most two epochs per source."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, build_source_weights(docs), MIX_BUDGET, MAX_EPOCHS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    docs = with_columns(
        read_documents(spark, data_dir),
        held_out="crc32(CAST(doc_id AS string)) % 4 <=> 2",
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and report each document's offset and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        by_word=True,
    )
    tokens = read_token_files(spark, path)
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to the original text."""
    vocabulary = piece_vocabulary()
    encoded = encode_pieces(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    decoded = decode_pieces(encoded, vocabulary, "decoded")
    return decoded.selectExpr(
        "doc_id", "ids", "array_size(ids) AS n_pieces", "decoded <=> text AS round_trip"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 24 shards balanced by byte size, then read them back and report each document's location."""
    shards = write_shards(
        read_documents(spark, data_dir),
        f"{create_scratch_folder(spark, 'shards')}/documents",
        24,
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the trusted set, and check it against its language's threshold."""
    return classify_quality(
        read_documents(spark, data_dir), trusted_ids(spark, data_dir)
    ).drop("key")


def neighbour_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and compute its similarity to the document with the next lower id."""
    return compare_with_next(read_documents(spark, data_dir))


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over the corpus, with a subroot per language and an inclusion proof per document."""
    return build_manifest(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest matching rule, falling back to a tree-based abuse classifier."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules(host, path, verdict)")
    rule_results = materialize(
        apply_rules(spark.read.parquet(f"{data_dir}/pages.parquet"), rules), "ruled"
    )
    return classify_urls(
        rule_results, train_url_model(build_labelled_urls(rule_results))
    ).drop("url")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding and its top five same-label positives, mine three slightly lower-scoring negatives."""
    return mine_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), IS_ANCHOR
    )
