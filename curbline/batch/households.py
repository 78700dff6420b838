"""Grouping the different spellings of one street address."""

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import string_array
from curbline.functions.fragments import MAX_FRAGMENT_WIDTH, cheapest_pieces
from curbline.functions.lexicon import Lexicon
from curbline.functions.spelling import MAX_COMPARED_BYTES, spelling_distance
from curbline.functions.text import clean_address
from curbline.geocoding.parsing import parse_text
from curbline.operators.components import connected_components
from curbline.operators.frames import (
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.lookups import left_join_lookup, look_up
from curbline.operators.scratch import materialize
from curbline.operators.sizing import repartition_if_small, repartition_by_keys

# Two spellings are linked if they differ by at most one edit per this many characters.
CHARS_PER_EDIT = 5

# The spellings of a small house are compared directly; in any other they must first share a fragment.
_IS_SMALL_GROUP = "crowd <= 32"

# The common characters of cleaned text, in groups whose counts fit one bigint.
_CHAR_GROUPS = {
    "a_to_m": ascii_lowercase[:13],
    "n_to_z": ascii_lowercase[13:],
    "signs": digits + " ,'-",
}

_SPELLING_KEY = ["house", "spelling"]
_MAX_EDITS_EXPR = f"int(length(spelling) DIV {CHARS_PER_EDIT})"

# The numbers of a spelling's pieces, and the place from 1 and the width of the one called ``piece``.
_NGRAM_INDICES_EXPR = f"sequence(0, {MAX_FRAGMENT_WIDTH} * length(spelling) - 1)"
_START = f"int(piece DIV {MAX_FRAGMENT_WIDTH} + 1)"
_WIDTH = f"(piece % {MAX_FRAGMENT_WIDTH} + 1)"
_NGRAM_TEXT_EXPR = f"substr(spelling, {_START}, {_WIDTH})"


def cluster_spellings(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cluster the cleaned texts that have a number and a ZIP.

    Texts of the same ZIP and house number are linked if the rest is spelled nearly alike, and a
    ``cluster`` is all that is linked by any chain. It is named by its first text.
    """
    counted = aggregate_by(
        with_columns(rows, cleaned=clean_address("address")),
        ["cleaned"],
        n_rows="count(*)",
    )
    # Texts that agree in all the bytes that the spelling distance compares are one spelling.
    housed = with_columns_no_pushdown(
        parse_text(repartition_if_small(counted, "cleaned"), lexicon),
        house="IF(number != '' AND zip != '', concat_ws('|', zip, coalesce(prenum, ''), number, sufnum), NULL)",
        spelling=f"left(rest, {MAX_COMPARED_BYTES})",
    )
    texts = materialize(
        housed.where("house IS NOT NULL").select(
            "cleaned", "n_rows", "house", "spelling"
        ),
        "texts",
    )
    spellings = aggregate_by(
        texts,
        _SPELLING_KEY,
        first_text="min(cleaned)",
        n_texts="count(*)",
        n_rows="sum(n_rows)",
    )
    spellings = materialize(
        with_columns(spellings, node="monotonically_increasing_id()"), "spellings"
    )

    labels = materialize(
        connected_components(_build_similarity_edges(spellings)), "labels"
    )
    totals = aggregate_by(
        spellings.join(labels, "node"),
        ["component"],
        name="min(first_text)",
        all_texts="sum(n_texts)",
        all_rows="sum(n_rows)",
    )
    clustered = spellings.join(
        left_join_lookup(labels, materialize(totals, "clusters"), "component"),
        "node",
        "left",
    )
    return clustered.join(texts.drop("n_rows"), _SPELLING_KEY).selectExpr(
        "cleaned",
        "coalesce(name, first_text) AS cluster",
        "coalesce(all_texts, n_texts) AS cluster_texts",
        "coalesce(all_rows, n_rows) AS cluster_rows",
    )


def _build_similarity_edges(spellings: DataFrame) -> DataFrame:
    """Enough of the links to connect exactly what all of them connect.

    Most variants are near the commonest spelling of their house. They are linked to that anchor and
    never compared with each other, so a much-repeated address costs linear work.
    """
    houses = aggregate_by(
        spellings,
        ["house"],
        crowd="count(*)",
        anchor="max(struct(n_rows, spelling, node))",
    )
    members = look_up(
        spellings, materialize(houses.where("crowd > 1"), "houses"), ["house"]
    ).withColumn(
        "anchored", F.coalesce(_is_similar("spelling", "anchor.spelling"), F.lit(True))
    )
    members = materialize(members, "members")
    to_anchor = members.where("anchored AND node != anchor.node").selectExpr(
        "node AS a", "anchor.node AS b"
    )
    return to_anchor.union(
        _generate_candidate_pairs(members)
        .where(_is_similar("longer", "shorter"))
        .select("a", "b")
    )


def _is_similar(first: str, second: str) -> Column:
    return spelling_distance(first, second) <= 1 / CHARS_PER_EDIT


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """The pairs of one house, not both anchored, that might be near.

    A text within k edits is at most 2k away by the built-in distance, which has no swaps.
    """
    members = members.where("spelling != ''")
    few = members.where(_IS_SMALL_GROUP)
    many = members.where(f"NOT ({_IS_SMALL_GROUP})")
    pairs = _select_longer_side(few, "house", "anchored AS longer_anchored").join(
        _select_shorter_side(few, "house", "anchored"), "house"
    )
    pairs = _filter_candidate_pairs(pairs, "NOT (anchored AND longer_anchored)")
    if many.isEmpty():
        return pairs
    lacking_letters = " + ".join(
        f"bit_count(longer_{group} & ~{group})" for group in _CHAR_GROUPS
    )
    return pairs.union(
        _filter_candidate_pairs(
            find_fragment_matches(many), f"{lacking_letters} <= edits"
        ).distinct()
    )


def find_fragment_matches(members: DataFrame) -> DataFrame:
    """A row for each place where a spelling ``b`` holds one of the rarest fragments of a spelling ``a`` of its house.

    A text that may take k edits gets k + 1 disjoint fragments, chosen so that the fewest others have them:
    a city that the whole house shares is passed over. A swap counts against the fragment of its second
    character. Then some fragment has no edit and as many edits as fragments before it, so a near text holds
    it that close to its place, except that a swap may have moved its last character on by one.

    ``members`` has ``house``, ``node``, a non-empty ``spelling`` and ``anchored``. Two anchored ones never meet.
    """
    letters = {
        group: _letter_count_bitmask(letters) for group, letters in _CHAR_GROUPS.items()
    }
    members = with_columns_no_pushdown(
        repartition_by_keys(members.select(*_SPELLING_KEY, "node", "anchored"), "node"),
        **letters,
    )
    fragments = materialize(
        _build_index_fragments(members.where(f"{_MAX_EDITS_EXPR} > 0")), "fragments"
    )
    return look_up(
        _build_probe_ngrams(members), fragments, ["house", "key", "anchored"]
    )


def _filter_candidate_pairs(pairs: DataFrame, quick_test: str) -> DataFrame:
    plausible = f"""{quick_test} AND longer_size - size <= edits
        AND (longer_size > size OR longer_size = size AND a < b) AND levenshtein(longer, shorter, 2 * edits) >= 0"""
    return pairs.where(plausible).select("a", "b", "longer", "shorter")


def _select_longer_side(members: DataFrame, *more: str) -> DataFrame:
    own = [
        "node AS a",
        "spelling AS longer",
        "length(spelling) AS longer_size",
        f"{_MAX_EDITS_EXPR} AS edits",
    ]
    return members.selectExpr(*own, *more)


def _select_shorter_side(members: DataFrame, *more: str) -> DataFrame:
    return members.selectExpr(
        "node AS b", "spelling AS shorter", "length(spelling) AS size", *more
    )


def _build_index_fragments(members: DataFrame) -> DataFrame:
    """The rarest fragments of each spelling as the longer of a pair, at every place where a partner may hold them."""
    chosen = members.join(_select_rarest_ngrams(members), "node").selectExpr(
        "*", "posexplode(pieces) AS (earlier, piece)"
    )
    shifted = with_columns(
        chosen,
        shift=f"explode(sequence(-earlier, least(earlier, {_MAX_EDITS_EXPR} - earlier)))",
    )
    return _select_longer_side(
        shifted,
        "house",
        f"xxhash64({_START} + shift, {_NGRAM_TEXT_EXPR}) AS key",
        "explode(IF(anchored, array(false), array(false, true))) AS anchored",
        *(f"{group} AS longer_{group}" for group in _CHAR_GROUPS),
    )


def _select_rarest_ngrams(members: DataFrame) -> DataFrame:
    """The ``pieces`` of each ``node`` that the fewest of its house have in the same place. Wider ones win ties."""
    pieces = with_columns(members, piece=f"explode({_NGRAM_INDICES_EXPR})").selectExpr(
        "node",
        "piece",
        f"{_MAX_EDITS_EXPR} + 1 AS wanted",
        f"xxhash64(house, {_START}, {_NGRAM_TEXT_EXPR}) AS key",
    )
    shared = materialize(
        aggregate_by(pieces, ["key"], others="count(*) - 1").where("others > 0"),
        "shared-pieces",
    )
    priced = with_columns(
        left_join_lookup(pieces, shared, "key"),
        cost=f"coalesce(others, 0) + 1D / {_WIDTH}",
    )
    costs = aggregate_by(
        priced,
        ["node", "wanted"],
        costs="sort_array(collect_list(struct(piece, cost))).cost",
    )
    return materialize(
        costs.select("node", cheapest_pieces("costs", "wanted").alias("pieces")),
        "rarest-pieces",
    )


def _build_probe_ngrams(members: DataFrame) -> DataFrame:
    """Every piece of each spelling as the shorter of a pair, also with a swap at its end undone."""
    unswapped = f"concat(substr(spelling, {_START}, {_WIDTH} - 1), substr(spelling, {_START} + {_WIDTH} - 1 + swap, 1))"
    pieces = with_columns(
        with_columns(members, piece=f"explode({_NGRAM_INDICES_EXPR})"),
        swap="explode(array(0, 1))",
    )
    whole = pieces.where(f"{_START} + {_WIDTH} - 1 + swap <= length(spelling)")
    return _select_shorter_side(
        whole,
        "house",
        f"xxhash64({_START}, {unswapped}) AS key",
        "anchored",
        *_CHAR_GROUPS,
    )


def _letter_count_bitmask(letters: str) -> str:
    """SQL: four bits per letter, one for each time that the spelling has it. An edit takes at most one away."""
    count = "least(4, length(spelling) - length(replace(spelling, letter)))"
    return f"aggregate({string_array(letters)}, 0L, (bits, letter) -> shiftleft(bits, 4) + shiftleft(1, {count}) - 1)"
