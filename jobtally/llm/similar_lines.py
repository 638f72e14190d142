"""Segment-partition similarity join with an edit budget relative to the longer line's length.

Each line is split into more segments than its edit budget, so at least one appears unchanged in
every similar line. Lines are probed at every third position and each segment is indexed at three
offsets. No match is missed, and the key count is linear in line length regardless of the budget.

Most lines have no match and can be pruned with fewer keys: segments that start at a word boundary
only need to be looked up at word boundaries. A line is excluded from the join if its unmatched
word segments exceed its edit budget. Lines with too few words are never pruned.

The number of pairs that share a segment by chance is quadratic in corpus size. Two lower bounds on
edit distance filter them out before any text is shuffled: the difference in character counts and
the number of unmatched segments.

Near-duplicates of the same line all pass those filters, so their pairs are never enumerated. They
form a cluster that is indexed as a unit. A line is joined to each candidate cluster once, and the
search stops at the first match.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    is_valid_utf8,
    least,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from jobtally.llm.edit_distance import BYTES_PER_LETTER, fixed_width, within_edits
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.expressions import make_struct
from jobtally.session import default_settings

# Above this limit, segments are too narrow to index at multiple offsets.
MAX_EDIT_PERCENT = 10

_STRIDE = 3

# Even after skipping to word boundaries, prose has more segments of this length than a 5% budget.
_WORD_SEGMENT_LENGTH = 12
_WORD_SEGMENT = f"(?s) (.{{{_WORD_SEGMENT_LENGTH}}})"
_WORD_START = f"(?s) (?=(.{{{_WORD_SEGMENT_LENGTH}}}))"

# Deduplicate keys in long lines: a repeated phrase makes the self-join quadratic in line length.
_KEY_DEDUP_MIN_LENGTH = 2048
_ANY_POSITION = 2**32 - 1

# Ratio between the lower bounds of consecutive length bands. Each band has its own index.
_BAND_RATIO = 1.25

# Keys are larger than their text, so large corpora run in passes to limit shuffle disk usage.
_LETTERS_PER_PASS = 20_000_000
_MAX_PASSES = 14

# Ratio of main join keys to word-boundary keys in typical prose.
_WORD_KEY_SAVING = 2.5

# Each band's keys are hash-partitioned into slots so that a band can be split across passes.
_SLOTS = 1024

# Prefer shuffled hash joins to sort-merge joins whenever AQE finds that the hash tables fit.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Character class counts are bit-packed, five lanes per integer. Each lane's high bit is reserved.
_CHAR_COUNT_COLUMNS = [f"tally_{i}" for i in range(6)]
_LANES = 5
_LANE_BITS = 12
_LANE_HIGH_BIT = 1 << (_LANE_BITS - 1)

# The JVM does not JIT-compile larger methods, so Spark should split conditions that exceed this.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# More hops would produce fewer clusters, but with less similar members.
_MAX_HOPS_TO_LEADER = 3

# If at least this fraction of a line's probes match, the overlap is not considered coincidental.
_COMMON_SHARE = 1 / 8

# Verification is CPU-heavy on little data, so disable coalescing. Large clusters may spill to disk.
_SEARCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "4096",
}

# A cluster is replicated to each task that searches it, so tasks scale with sqrt(candidate count).
_CANDIDATE_WEIGHT = 64


def find_near_duplicate_lines(
    lines: DataFrame,
    first_occurrences: DataFrame,
    percent: int,
    min_length: int,
    folder: str,
) -> DataFrame:
    """Return the ``digest`` of each line within ``percent`` edit distance of an earlier line.

    ``lines`` has ``digest`` and ``line`` columns. ``first_occurrences`` has one row per digest,
    with its ``first`` position and ``length``. Every pair whose longer line has at least
    ``min_length`` code points is covered.
    """
    min_edits = min_length * percent // 100
    min_match_length = min_length - min_edits
    first_occurrences = first_occurrences.filter(col("length") >= min_match_length)
    chars_by_length = _count_chars_by_band(first_occurrences, col("length"))
    if not chars_by_length:
        return first_occurrences.select("digest")
    line_ids = first_occurrences.orderBy("first").select(
        "digest", monotonically_increasing_id().alias("id")
    )
    # Sort by length so that each pass can skip data pages outside its length range.
    texts = store(
        lines.filter(F.length("line") >= min_match_length)
        .dropDuplicates(["digest"])
        .join(store(line_ids, folder), "digest")
        .select("id", "digest", "line", F.length("line").alias("length"))
        .sortWithinPartitions("length"),
        folder,
    )
    texts = _prune_unmatchable_lines(texts, chars_by_length, percent, folder)
    chars_by_band = _count_chars_by_band(texts, _length_band(col("length")))
    if not chars_by_band:
        return texts.select("digest")
    passes = _plan_passes(chars_by_band, _pass_size(chars_by_length))
    with default_settings(lines.sparkSession, _HASH_JOIN_CONF):
        shared_key_dfs = [
            store(_find_shared_keys(texts, slots, percent, min_edits), folder)
            for slots in passes
        ]
    shared_keys = reduce(DataFrame.union, shared_key_dfs)
    texts = store(
        texts.join(shared_keys.select("id").distinct(), "id", "left_semi"), folder
    )
    char_counts = store(_count_char_classes(texts), folder)
    probes = shared_keys.filter(~col("indexed"))
    index = shared_keys.filter("indexed")

    # Most lines are resolved by checking only their earliest candidate.
    with default_settings(lines.sparkSession, _CODEGEN_CONF):
        initial_candidates = store(
            _find_initial_candidates(probes, char_counts, percent, min_edits), folder
        )
    singleton_clusters = char_counts.withColumns(
        {"leader": col("id"), "tried": col("id")}
    )
    matched = _verify_candidates(
        initial_candidates, singleton_clusters, texts, percent, folder
    )

    # Check the remaining lines against every cluster that could contain a match.
    clusters = store(_cluster_lines(probes, char_counts, initial_candidates), folder)
    unmatched = store(clusters.join(matched, "id", "left_anti"), folder)
    with default_settings(lines.sparkSession, _CODEGEN_CONF):
        candidates = store(
            _find_candidate_clusters(
                unmatched, probes, index, clusters, percent, min_edits
            ),
            folder,
        )
    return matched.union(
        _verify_candidates(candidates, clusters, texts, percent, folder)
    ).select("digest")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor)).cast("int")


def _scale_count(count: Column, numerator: int, denominator: int) -> Column:
    return _int_divide(count.cast("bigint") * numerator, denominator)


def _max_edits(length: Column, percent: int) -> Column:
    """Return a line's edit budget against its longest possible match."""
    return _scale_count(length, percent, 100 - percent)


def _length_band(length: Column) -> Column:
    return log(_BAND_RATIO, length).cast("int")


def _segment_width(band: Column, percent: int, min_edits: int) -> Column:
    """Return the segment width that fits a pair's shorter line; smaller budgets narrow it."""
    band_start = floor(F.pow(lit(_BAND_RATIO), band))
    edits = greatest(_scale_count(band_start, percent, 100), lit(min_edits))
    return _int_divide(_scale_count(edits, 100 - percent, percent), edits + 1)


def _count_chars_by_band(lines: DataFrame, band: Column) -> dict[int, int]:
    return dict(lines.groupBy(band).sum("length").collect())


def _pass_size(chars_by_band: dict[int, int]) -> int:
    return max(_LETTERS_PER_PASS, math.ceil(sum(chars_by_band.values()) / _MAX_PASSES))


def _plan_passes(
    chars_by_band: dict[int, int], size: float | None = None
) -> list[range]:
    """Split all slots into ranges with equal character counts of at most ``size`` each."""
    total_chars = sum(chars_by_band.values())
    n_passes = math.ceil(total_chars / (size or _pass_size(chars_by_band)))
    boundaries, chars_seen = [0], 0
    for band, count in sorted(chars_by_band.items()):
        while (
            len(boundaries) < n_passes
            and (offset := total_chars * len(boundaries) // n_passes - chars_seen)
            < count
        ):
            boundaries.append(band * _SLOTS + offset * _SLOTS // count)
        chars_seen += count
    return [
        range(*bounds)
        for bounds in pairwise([*boundaries, (max(chars_by_band) + 1) * _SLOTS])
    ]


def _prune_unmatchable_lines(
    texts: DataFrame, chars_by_length: dict[int, int], percent: int, folder: str
) -> DataFrame:
    """Drop lines from ``texts`` that cannot match any earlier or later line.

    Each word segment that no other line contains at a nearby position costs at least one edit.
    """
    join_condition = (col("own.id") != col("other.id")) & _keys_match_nearby(
        "own", "other", percent
    )

    def count_shared_segments(slots: range) -> DataFrame:
        segments = _build_word_keys(texts, slots, percent, disjoint=True).alias("own")
        word_starts = _build_word_start_keys(texts, slots, percent).alias("other")
        return store(
            count_by_key(segments.join(word_starts, join_condition, "semi"), "id"),
            folder,
        )

    with default_settings(texts.sparkSession, _HASH_JOIN_CONF):
        partial_counts = map(
            count_shared_segments,
            _plan_passes(
                chars_by_length, _pass_size(chars_by_length) * _WORD_KEY_SAVING
            ),
        )
        shared_counts = (
            reduce(DataFrame.union, partial_counts)
            .groupBy("id")
            .agg(F.sum("copies").alias("found"))
        )
    n_missing = regexp_count(_prepend_space("line"), lit(_WORD_SEGMENT)) - coalesce(
        "found", lit(0)
    )
    is_unmatchable = is_valid_utf8("line") & (
        n_missing > _max_edits(col("length"), percent)
    )
    return store(
        texts.join(shared_counts.hint("merge"), "id", "left")
        .filter(~is_unmatchable)
        .drop("found"),
        folder,
    )


def _prepend_space(col_name: str) -> Column:
    """Prepend a space so that the first word is delimited like the others."""
    return concat(lit(" "), col_name)


def _build_word_start_keys(texts: DataFrame, slots: range, percent: int) -> DataFrame:
    """Build a key at every word start, merging a long line's duplicates into one wildcard row."""
    is_long = col("length") >= _KEY_DEDUP_MIN_LENGTH
    packed_position = F.min("spot").bitwiseOR(
        when(F.count("*") > 1, _ANY_POSITION).otherwise(0)
    )
    return (
        _build_word_keys(texts.filter(is_long), slots, percent, disjoint=False)
        .groupBy("key", "id")
        .agg(packed_position.alias("spot"))
        .union(_build_word_keys(texts.filter(~is_long), slots, percent, disjoint=False))
    )


def _build_word_keys(
    texts: DataFrame, slots: range, percent: int, disjoint: bool
) -> DataFrame:
    """Return one row per word-aligned ``key`` in ``slots``, with its packed position (``spot``).

    With ``disjoint``, the keys are the line's non-overlapping word segments, assigned to the slots
    for its own length. Otherwise every word start gets a key, covering all possible match lengths.
    """
    length, offset = col("length"), col("at")
    if disjoint:
        # Lines never contain a line feed, so it can safely mark the space before each segment.
        delimiter = "\n"
        text = regexp_replace(_prepend_space("line"), _WORD_SEGMENT, "\n$1")
        tolerance = 0
    else:
        delimiter = " "
        text = _prepend_space("line")
        tolerance = percent
    min_pass_length = slots.start // _SLOTS
    max_pass_length = (slots.stop - 1) // _SLOTS
    min_match_length = length - _scale_count(length, tolerance, 100)
    max_match_length = length + _max_edits(length, tolerance)
    slot_bounds = make_struct(
        low=slots.start
        - least(max_match_length, lit(max_pass_length)).cast("bigint") * _SLOTS,
        high=slots.stop
        - 1
        - greatest(min_match_length, lit(min_pass_length)).cast("bigint") * _SLOTS,
    )

    def slice_encoded(start: Column, size: int) -> Column:
        return substring("code", start * BYTES_PER_LETTER + 1, size * BYTES_PER_LETTER)

    last_offset = (
        _int_divide(octet_length("code"), BYTES_PER_LETTER) - _WORD_SEGMENT_LENGTH - 1
    )
    # With plain equality, Spark would infer a not-null filter and encode each line again.
    is_delimiter = slice_encoded(offset, 1).eqNullSafe(fixed_width(lit(delimiter)))
    slot = col("key").bitwiseAND(_SLOTS - 1)
    return (
        texts.filter(
            length.between(
                min_pass_length - min_pass_length * tolerance // 100,
                max_pass_length * 100 // (100 - tolerance),
            )
        )
        .select(
            "id", "length", fixed_width(text).alias("code"), inline(array(slot_bounds))
        )
        .withColumn("at", explode(sequence(lit(0), greatest(last_offset, lit(0)))))
        .filter(is_delimiter)
        .withColumn(
            "key",
            explode(array(xxhash64(slice_encoded(offset + 1, _WORD_SEGMENT_LENGTH)))),
        )
        .filter(slot.between(col("low"), col("high")))
        .select("key", "id", _pack_position(length, offset))
    )


def _build_segment_keys(
    texts: DataFrame, slots: range, percent: int, min_edits: int, indexed: bool
) -> DataFrame:
    """Return one row per segment ``key`` in ``slots``, with its packed position (``spot``).

    A line probes only its own length band, but is ``indexed`` in every band that could match it.
    """
    length, band, width, key_number = map(col, ("length", "band", "width", "number"))
    # Deriving the key count from ``code`` makes Spark encode once per line instead of once per key.
    n_chars = _int_divide(octet_length("code"), BYTES_PER_LETTER)
    key_length = width - _STRIDE + 1
    if indexed:
        min_band = _length_band(length - _scale_count(length, percent, 100))
        max_band = _length_band(length + _max_edits(length, percent))
        n_keys = _int_divide(n_chars, width) * _STRIDE
        offset = _int_divide(key_number, _STRIDE) * width + key_number % _STRIDE
    else:
        min_band = max_band = _length_band(length)
        n_keys = _int_divide(n_chars - key_length, _STRIDE) + 1
        offset = key_number * _STRIDE
    min_band = greatest(min_band, lit(slots.start // _SLOTS))
    max_band = least(max_band, lit((slots.stop - 1) // _SLOTS))
    encoded = fixed_width(col("line"))
    segment = substring(
        "code", offset * BYTES_PER_LETTER + 1, key_length * BYTES_PER_LETTER
    )
    slot = band * _SLOTS + col("key").bitwiseAND(_SLOTS - 1)
    return (
        texts.filter(min_band <= max_band)
        .withColumn("band", explode(sequence(min_band, max_band)))
        .withColumns(
            {"width": _segment_width(band, percent, min_edits), "code": encoded}
        )
        .withColumn("number", explode(sequence(lit(0), n_keys - 1)))
        .withColumn("key", explode(array(xxhash64(band, segment))))
        .filter((slot >= slots.start) & (slot < slots.stop))
        .select("key", "id", _pack_position(length, offset))
    )


def _pack_position(length: Column, start: Column) -> Column:
    return shiftleft(length.cast("bigint"), 32).bitwiseOR(start).alias("spot")


def _unpack_position(col_name: str) -> tuple[Column, Column]:
    """Unpack the line length and offset, which share one bigint to reduce shuffle size."""
    return shiftright(col_name, 32), col(col_name).bitwiseAND(2**32 - 1)


def _keys_match_nearby(left: str, right: str, percent: int) -> Column:
    """Check that two rows share a key, with lengths and offsets within the edit budget."""
    left_length, left_offset = _unpack_position(f"{left}.spot")
    right_length, right_offset = _unpack_position(f"{right}.spot")
    length_diff = left_length - right_length
    budget = _scale_count(greatest(left_length, right_length), percent, 100)
    return (
        (col(f"{left}.key") == col(f"{right}.key"))
        & (F.abs(length_diff) <= budget)
        & (
            (F.abs(2 * (left_offset - right_offset) - length_diff) <= budget)
            | (right_offset == _ANY_POSITION)
        )
    )


def _find_shared_keys(
    texts: DataFrame, slots: range, percent: int, min_edits: int
) -> DataFrame:
    """Return the keys that a line shares with an earlier line at a nearby position.

    Each row has the key's position range (``low`` to ``high``) and its ``earliest`` indexed line.
    """
    probes = _build_segment_keys(texts, slots, percent, min_edits, indexed=False)
    index = _build_segment_keys(texts, slots, percent, min_edits, indexed=True)
    join_condition = (col("earlier.id") < col("later.id")) & _keys_match_nearby(
        "later", "earlier", percent
    )
    # Repartition so that both consumers of the few matched probes reuse the same exchange.
    matched_probes = (
        probes.alias("later")
        .join(index.alias("earlier"), join_condition, "semi")
        .repartition("id")
    )
    matched_index = index.alias("earlier").join(
        matched_probes.alias("later"), join_condition, "semi"
    )
    index_entry = when(col("indexed"), struct("id", "length", "low", "high", "uses"))
    return (
        _deduplicate_line_keys(matched_index)
        .withColumn("indexed", lit(True))
        .union(_deduplicate_line_keys(matched_probes).select("*", lit(False)))
        .withColumn("earliest", F.min(index_entry).over(Window.partitionBy("key")))
    )


def _deduplicate_line_keys(keys: DataFrame) -> DataFrame:
    """Aggregate to one row per key and line, with its position range and occurrence count.

    Positions are in half characters from the line's midpoint, so an edit shifts them by up to one.
    """
    length, offset = _unpack_position("spot")
    position = 2 * offset - length
    return keys.groupBy("key", "id", length.alias("length")).agg(
        F.min(position).alias("low"),
        F.max(position).alias("high"),
        F.count("*").alias("uses"),
    )


def _count_char_classes(texts: DataFrame) -> DataFrame:
    """Count each line's characters by class. Counts are null if the line could overflow a lane."""
    fits_lane = col("length") < _LANE_HIGH_BIT
    chars = texts.filter(fits_lane).select(
        "id", "length", explode(split(make_valid_utf8("line"), "")).alias("letter")
    )
    char_codes = chars.withColumn("kind", F.ascii("letter"))
    col_index = col("kind") % len(_CHAR_COUNT_COLUMNS)
    lane = col("kind") % _LANES
    increment = call_function("shiftleft", lit(1).cast("bigint"), lane * _LANE_BITS)
    sums = [
        F.sum(when(col_index == i, increment).otherwise(0)).alias(name)
        for i, name in enumerate(_CHAR_COUNT_COLUMNS)
    ]
    long_lines = texts.filter(~fits_lane).select("id", "length")
    return (
        char_codes.groupBy("id", "length")
        .agg(*sums)
        .unionByName(long_lines, allowMissingColumns=True)
    )


def _count_unmatched_chars() -> Column:
    """Sum a line's per-class character excess over its ``partner``, a lower bound on edits."""
    high_bits = sum(_LANE_HIGH_BIT << (lane * _LANE_BITS) for lane in range(_LANES))

    def saturating_subtract(col_name: str) -> Column:
        # A lane's high bit stays set unless the partner's count is greater.
        difference = col(col_name).bitwiseOR(high_bits) - col(f"partner.{col_name}")
        no_borrow_bits = difference.bitwiseAND(high_bits)
        return difference.bitwiseAND(
            no_borrow_bits - shiftright(no_borrow_bits, _LANE_BITS - 1)
        )

    # Reducing modulo 2**_LANE_BITS - 1 sums the lanes, just as modulo 9 sums decimal digits.
    return coalesce(
        sum(map(saturating_subtract, _CHAR_COUNT_COLUMNS)) % (2 * _LANE_HIGH_BIT - 1),
        lit(0),
    )


def _edit_budget(other_length: Column, percent: int) -> Column:
    return _scale_count(greatest("length", other_length), percent, 100)


def _passes_position_filter(budget: Column) -> Column:
    """Check whether ``budget`` edits can shift a key to its position in the ``partner``."""
    gaps = col("low") - col("partner.high"), col("partner.low") - col("high")
    return greatest(*gaps) <= budget


def _passes_bound_filters(
    min_length: Column, max_length: Column, budget: Column
) -> Column:
    """Check that ``partner`` is earlier, with length and character counts within ``budget``."""
    length = col("length")
    return (
        (col("partner.id") < col("id"))
        & length.between(min_length - budget, max_length + budget)
        & (_count_unmatched_chars() <= budget + least(length - min_length, lit(0)))
    )


def _find_initial_candidates(
    probes: DataFrame, char_counts: DataFrame, percent: int, min_edits: int
) -> DataFrame:
    """Pair each ``id`` with the first ``earlier`` line that passes the lower-bound filters.

    Only the earliest line indexed under each shared key is considered.
    """
    other_length = col("partner.length")
    budget = _edit_budget(other_length, percent)
    width = _segment_width(_length_band(col("length")), percent, min_edits)
    key_matches = probes.withColumnRenamed("earliest", "partner").filter(
        _passes_position_filter(budget)
    )
    pairs = (
        key_matches.groupBy(
            "id", "length", struct("partner.id", "partner.length").alias("partner")
        )
        .agg(F.sum("partner.uses").alias("found"))
        .filter(col("found") >= _int_divide(other_length, width) - budget)
        .select("id", col("partner.id").alias("earlier"))
    )
    candidates = salted_join(
        pairs.join(char_counts, "id"),
        char_counts.select(col("id").alias("earlier"), struct("*").alias("partner")),
        "earlier",
        counts=count_by_key(pairs, "earlier"),
        spread_by=["id"],
        where=_passes_bound_filters(other_length, other_length, budget),
    )
    return candidates.groupBy("id").agg(F.min("earlier").alias("earlier"))


def _cluster_lines(
    probes: DataFrame, char_counts: DataFrame, tried: DataFrame
) -> DataFrame:
    """Label each line with its cluster ``leader`` and the candidate already ``tried``.

    A line links to its initial candidate or, if much of its text is shared, to the earliest line
    sharing any of it. Following those links gives the leader. Clustering only affects performance.
    """
    overlap_edges = (
        probes.groupBy("id", "length")
        .agg(F.min("earliest.id").alias("earlier"), F.sum("uses").alias("found"))
        .filter(col("found") * _STRIDE >= col("length") * _COMMON_SHARE)
        .select("id", "earlier")
    )
    leaders = edges = (
        tried.union(overlap_edges).groupBy("id").agg(F.min("earlier").alias("leader"))
    )
    for _ in range(_MAX_HOPS_TO_LEADER - 1):
        leaders = leaders.join(edges.toDF("leader", "next"), "leader", "left")
        leaders = leaders.select("id", coalesce("next", "leader").alias("leader"))
    joined = char_counts.join(tried.toDF("id", "tried"), "id", "left").join(
        leaders, "id", "left"
    )
    return joined.withColumns(
        {name: coalesce(name, "id") for name in ("tried", "leader")}
    )


def _compute_cluster_bounds(clusters: DataFrame) -> DataFrame:
    """Return each cluster's size, length range and maximum count per character class."""
    lane_masks = [(_LANE_HIGH_BIT - 1) << (lane * _LANE_BITS) for lane in range(_LANES)]

    def max_per_lane(col_name: str) -> Column:
        packed_max = sum(F.max(col(col_name).bitwiseAND(mask)) for mask in lane_masks)
        return when(F.max("length") < _LANE_HIGH_BIT, packed_max).alias(col_name)

    return clusters.groupBy("leader").agg(
        F.count("*").alias("copies"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        *map(max_per_lane, _CHAR_COUNT_COLUMNS),
    )


def _find_candidate_clusters(
    unmatched: DataFrame,
    probes: DataFrame,
    index: DataFrame,
    clusters: DataFrame,
    percent: int,
    min_edits: int,
) -> DataFrame:
    """Pair each ``id`` with the ``earlier`` leaders of its cluster and any passing the filters."""
    cluster_keys = (
        index.join(clusters.select("id", "leader"), "id")
        .groupBy("key", "leader")
        .agg(
            *[F.min(name).alias(name) for name in ("id", "low")],
            *[F.max(name).alias(name) for name in ("high", "uses")],
        )
    )
    partner = struct("id", "low", "high", "uses", *_CHAR_COUNT_COLUMNS).alias("partner")
    cluster_index = salted_join(
        cluster_keys, _compute_cluster_bounds(clusters), "leader", spread_by=["key"]
    ).select("key", "leader", "shortest", "longest", partner)
    own_clusters = unmatched.filter(col("leader") != col("id")).select("id", "leader")
    probe_lines = unmatched.select(
        "id", col("leader").alias("home"), *_CHAR_COUNT_COLUMNS
    )
    probes = probes.select("key", "id", "length", "low", "high").join(probe_lines, "id")
    budget = _edit_budget(col("longest"), percent)
    is_candidate = (
        (col("leader") != col("home"))
        & _passes_position_filter(budget)
        & _passes_bound_filters(col("shortest"), col("longest"), budget)
    )
    counts = count_by_key(probes, "key")
    width = _segment_width(_length_band(col("length")), percent, min_edits)
    return (
        salted_join(
            probes,
            cluster_index,
            "key",
            counts=counts,
            spread_by=["id"],
            where=is_candidate,
        )
        .groupBy("id", "length", "leader", "shortest", "longest")
        .agg(F.sum("partner.uses").alias("found"))
        .filter(col("found") >= _int_divide(col("shortest"), width) - budget)
        .select("id", col("leader").alias("earlier"))
        .union(own_clusters)
    )


def _count_missing_segments() -> Column:
    """Count a line's word segments that are absent from its ``partner``, a lower bound on edits."""
    segments = regexp_extract_all(_prepend_space("line"), lit(_WORD_SEGMENT))
    word_starts = regexp_extract_all(_prepend_space("partner.line"), lit(_WORD_START))
    return when(
        is_valid_utf8("line"), F.size(array_except(segments, word_starts))
    ).otherwise(0)


def _verify_candidates(
    candidates: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    percent: int,
    folder: str,
) -> DataFrame:
    """Return the ``id`` and ``digest`` of lines with a match in the cluster led by ``earlier``."""
    counts = candidates.groupBy("earlier").agg(
        (sqrt(F.count("*")) * _CANDIDATE_WEIGHT).alias("copies")
    )
    candidate_clusters = clusters.join(
        counts, col("leader") == col("earlier"), "left_semi"
    )
    required_ids = (
        candidates.select("id").union(candidate_clusters.select("id")).distinct()
    )
    texts = store(
        texts.drop("length").join(required_ids, "id", "left_semi"), folder
    ).hint("merge")
    partner = struct("id", "line", "length", *_CHAR_COUNT_COLUMNS).alias("partner")
    members = candidate_clusters.join(texts, "id").select(
        col("leader").alias("earlier"), partner
    )
    other_length = col("partner.length")
    budget = _edit_budget(other_length, percent)
    is_unchecked = col("partner.id") != col("tried")
    is_candidate = is_unchecked & _passes_bound_filters(
        other_length, other_length, budget
    )
    is_match = within_edits(col("line"), col("partner.line"), budget)
    matched = salted_join(
        candidates.join(clusters, "id").join(texts, "id"),
        members.hint("merge"),
        "earlier",
        "left_semi",
        counts=counts,
        spread_by=["id"],
        where=when(is_candidate, when(_count_missing_segments() <= budget, is_match)),
    )
    with default_settings(matched.sparkSession, _SEARCH_CONF):
        return store(matched.select("id", "digest"), folder)
