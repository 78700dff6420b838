"""Similarity between adjacent documents, used to detect runs of boilerplate in a crawl.

Documents are ordered by descending ``doc_id``, with wraparound. The table is range-partitioned by id, and the highest
row of each range is replicated to the range above it, so each task reads only its own range plus one boundary row.
"""

from pyspark.sql import DataFrame

from curbline.llm.fingerprints import fingerprint_similarity, with_fingerprints
from curbline.llm.id_ranges import TEXT_CHECKSUM, IdRanges, long_array_sql
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.scratch import materialize

_SORT_KEY = ["doc_id", "checksum", "text_hash"]
_RANGE_WINDOW = window_clause(["part"], ["is_own", *_SORT_KEY])


def compare_with_next(docs: DataFrame, edit: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars``, ``fingerprint`` and similarity to the next document (``near_next``).

    The next document is the one with the next lower id; the lowest wraps around to the highest. ``edit`` is a SQL
    expression over ``text``, ``n_chars`` and ``next_text`` that produces an edited text. If given, the result also has
    that text's ``edited_sha256``, ``edited_fingerprint`` and similarity to the original (``near_edited``).

    Null texts are treated as empty, and long texts are not truncated. Null ids sort lowest. Ties on id are broken by
    the text's CRC-32, so duplicate rows are adjacent. A single-row input is compared with itself. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    partitioned = with_columns(
        _partition_by_id_range(texts), n_chars="bigint(length(text))"
    )
    if edit is None:
        fingerprints = with_fingerprints(partitioned)
        edit_columns = []
    else:
        edited = with_columns(
            with_columns(partitioned, next_text=f"lag(text) {_RANGE_WINDOW}"),
            edited=edit,
        )
        fingerprints = with_fingerprints(
            edited.drop("next_text"), fingerprint="text", edited_fingerprint="edited"
        )
        fingerprints = with_columns(fingerprints, edited_sha256="sha2(edited, 256)")
        edited_similarity = fingerprint_similarity(
            "fingerprint", "edited_fingerprint"
        ).alias("near_edited")
        edit_columns = ["edited_sha256", "edited_fingerprint", edited_similarity]
    paired = with_columns(
        fingerprints.drop("text", "edited"),
        next_fingerprint=f"lag(fingerprint) {_RANGE_WINDOW}",
    )
    next_similarity = fingerprint_similarity("fingerprint", "next_fingerprint").alias(
        "near_next"
    )
    return paired.where("is_own").select(
        "doc_id", "n_chars", "fingerprint", next_similarity, *edit_columns
    )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Assign each id range to its own partition, ``part``. Replicated boundary rows have ``is_own`` set to false."""
    keyed = with_columns(texts, checksum=TEXT_CHECKSUM, text_hash="xxhash64(text)")
    keys = materialize(
        keyed.selectExpr(*_SORT_KEY, "octet_length(text) AS size"), "keys"
    )
    ranges = IdRanges.of(keys, keys.selectExpr("sum(size)").first()[0] or 0)
    range_id_sql = ranges.number("checksum")
    max_key_sql = f"max(struct({', '.join(_SORT_KEY)}))"
    max_keys = dict(
        aggregate_by(
            with_columns(keys, home=range_id_sql), ["home"], key=max_key_sql
        ).collect()
    )
    range_ids = sorted(max_keys)

    def range_lookup_sql(values: dict[int, int | None]) -> str:
        return f"{long_array_sql(map(values.get, range(len(ranges))))}[home]"

    is_boundary = " AND ".join(
        f"{name} <=> {range_lookup_sql({n: key[name] for n, key in max_keys.items()})}"
        for name in _SORT_KEY
    )
    replicate_sql = f"explode(IF({is_boundary}, array(true, false), array(true)))"
    replicated = with_columns(
        with_columns(keyed, home=range_id_sql), is_own=replicate_sql
    )
    assigned = with_columns(
        replicated,
        part=f"int(IF(is_own, home, {range_lookup_sql(dict(zip(range_ids, range_ids[1:] + range_ids[:1])))}))",
    )
    return assigned.drop("home").repartitionById(len(ranges), "part")
