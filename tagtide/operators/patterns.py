"""Week searches in pattern mode, where the term followed by the key separator is a regular expression.

To avoid a cross join of terms and keys, candidates are prefiltered on *anchors*: substrings of which every keyword
matching the term contains at least one. Terms and keywords are joined on anchor, and only those pairs are tested:

* a literal term must appear right before a separator, so its anchor is its own suffix;
* a regex term has one required literal fragment for each of its alternatives;
* a term with no required literal, such as ``.*``, uses the empty string. Every keyword has it, so no match is missed.

The terms and keywords of each fragment are split into blocks based on their counts. Expressions are Perl-compatible
and are matched in linear time by RE2. Only syntax that RE2 lacks, such as backreferences, falls back to ``re``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from re import _constants as syntax
from re import _parser

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.labels import DAY_KEY_SEPARATOR, day_key, day_label
from tagtide.functions.times import day_of
from tagtide.operators.counts import keyword_series
from tagtide.operators.ordering import get_latest_per_key
from tagtide.operators.trends import STANDARD_RULE, TrendRule, with_trend_and_chart
from tagtide.sources.documents import STORAGE_ORDER
from tagtide.tasks import flat_map_rows, repartition_work, task_count
from tagtide.workspace import materialize

_ENDING_CHARS = 64
_FRAGMENT_CHARS = 3
_COMMON_ENDING_CHARS = 2
_TERMS_PER_BLOCK = 200
_KEYWORDS_PER_BLOCK = 20_000

_PATTERN_CHARACTER = r"[\\.\[\]{}()*+?^$|]"
_MATCHES = "term STRING, keyword STRING, day DATE"


def match_patterns(terms: DataFrame, points: DataFrame) -> DataFrame:
    """Return the last stored point per ``term`` and hour among the day documents whose key matches the term.

    ``points`` are week points with their storage order columns. An invalid regex matches nothing.
    """
    dated = materialize(points.withColumn("day", day_of("hour_start")), "week-points")
    keywords = repartition_work(
        dated.groupBy("keyword").agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
    suffixes = dated.agg(
        F.collect_set(F.concat(F.lit(DAY_KEY_SEPARATOR), day_label("day")))
    ).first()[0]
    is_regex = F.col("term").rlike(_PATTERN_CHARACTER)
    matches = _match_literal_terms(
        terms.select("term").filter(~is_regex), keywords
    ).union(
        _match_regex_terms(terms.select("term").filter(is_regex), keywords, suffixes)
    )
    # Spark estimates exploded rows at the size of their source. The join hints prevent it from broadcasting them.
    matched_points = matches.join(dated.hint("merge"), ["keyword", "day"])
    latest_points = get_latest_per_key(
        matched_points, ["term", "hour_start"], STORAGE_ORDER
    )
    return latest_points.selectExpr(
        "term", "hour_start", "mentions", "keyword AS matched_keyword"
    )


def pattern_trends(
    terms: DataFrame, points: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Combine the matches of each ``term`` into a single series and add its trend and chart."""
    series = keyword_series(match_patterns(terms, points), ["term"])
    return with_trend_and_chart(terms.join(series.hint("merge"), "term", "left"), rule)


def extract_anchors(term: str, suffixes: Sequence[str] = ()) -> set[str]:
    """Return the anchors of a regex term, skipping text in the key ``suffixes``, which cannot filter keywords."""
    try:
        parsed = _parser.parse(term + DAY_KEY_SEPARATOR)
        # Python parses a POSIX class as a set followed by a literal bracket, which would wrongly become required.
        can_prefilter = not parsed.state.flags & re.IGNORECASE and "[:" not in term
        return _required_fragments(parsed, suffixes) if can_prefilter else {""}
    except (re.error, OverflowError, RecursionError):
        return {""}


def _required_fragments(nodes: Sequence[tuple], suffixes: Sequence[str]) -> set[str]:
    """Return the most selective fragments such that every match of the parsed ``nodes`` contains at least one."""
    choices = [{""}]
    for opcode, group in groupby(nodes, key=lambda node: node[0]):
        values = [value for _, value in group]
        if opcode is syntax.LITERAL:
            text = "".join(map(chr, values))
            ngrams = (
                text[start : start + _FRAGMENT_CHARS] for start in range(len(text))
            )
            choices += [
                {ngram}
                for ngram in ngrams
                if ngram.isprintable() and all(ngram not in s for s in suffixes)
            ]
        elif opcode is syntax.BRANCH:
            choices += [
                set().union(
                    *(_required_fragments(branch, suffixes) for branch in branches)
                )
                for _, branches in values
            ]
        elif opcode is syntax.SUBPATTERN:
            choices += [
                _required_fragments(inner, suffixes)
                for _, flags, _, inner in values
                if not flags & re.IGNORECASE
            ]
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            choices += [
                _required_fragments(inner, suffixes)
                for min_repeats, _, inner in values
                if min_repeats
            ]
    return max(
        choices,
        key=lambda ngrams: (
            min(len(ngram.rstrip("-")) for ngram in ngrams),
            -len(ngrams),
        ),
    )


def _match_literal_terms(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    # A keyword may itself contain separators or end in hyphens, so a term can end at several positions in it.
    lookahead = f"substr(concat(keyword, '{DAY_KEY_SEPARATOR}'), i + 1, {len(DAY_KEY_SEPARATOR)})"
    end_positions = f"filter(sequence(0, length(keyword)), i -> {lookahead} = '{DAY_KEY_SEPARATOR}')"
    anchors_sql = _substrings_sql(
        end_positions, f"least(i, {_ENDING_CHARS})", "substr(keyword, i - n + 1, n)"
    )
    # Short suffixes are hot keys, so salt them to spread their keywords across all tasks.
    num_salts = f"IF(length(anchor) <= {_COMMON_ENDING_CHARS}, {task_count(terms.sparkSession)}, 1)"
    keyword_anchors = keywords.selectExpr("*", f"explode({anchors_sql}) AS anchor")
    keyword_anchors = keyword_anchors.selectExpr(
        "*", f"pmod(hash(keyword), {num_salts}) AS part"
    )
    term_anchors = terms.selectExpr("term", f"right(term, {_ENDING_CHARS}) AS anchor")
    term_anchors = term_anchors.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS part"
    )
    return (
        keyword_anchors.join(term_anchors.hint("merge"), ["anchor", "part"])
        .select("term", "keyword", F.explode("days").alias("day"))
        .filter(
            F.contains(
                day_key("keyword", day_label("day")),
                F.concat("term", F.lit(DAY_KEY_SEPARATOR)),
            )
        )
    )


def _match_regex_terms(
    terms: DataFrame, keywords: DataFrame, suffixes: list[str]
) -> DataFrame:
    def emit_anchors(term: str) -> Iterator[tuple]:
        if _regex_match_mask(term, pa.array([""])) is not None:
            yield from ((term, anchor) for anchor in extract_anchors(term, suffixes))

    term_anchors = materialize(
        flat_map_rows(terms, emit_anchors, "term STRING, anchor STRING"), "anchors"
    )
    ngram = f"substr(concat(keyword, '{DAY_KEY_SEPARATOR}'), i + 1, n)"
    fragments = F.expr(
        f"explode({_substrings_sql('sequence(0, length(keyword))', _FRAGMENT_CHARS, ngram)}) AS anchor"
    )
    keyword_anchors = keywords.select("*", fragments)
    blocks = _count_blocks_per_anchor(term_anchors, _TERMS_PER_BLOCK, "term_blocks")
    blocks = materialize(
        blocks.join(
            _count_blocks_per_anchor(
                keyword_anchors, _KEYWORDS_PER_BLOCK, "key_blocks"
            ),
            "anchor",
        ),
        "blocks",
    )
    term_side = term_anchors.join(blocks, "anchor").selectExpr(
        "anchor",
        "pmod(hash(term), term_blocks) AS row_no",
        "explode(sequence(0, key_blocks - 1)) AS column_no",
        "term",
    )
    key_side = (
        keyword_anchors.join(blocks.hint("shuffle_hash"), "anchor")
        .selectExpr("*", "explode(sequence(0, term_blocks - 1)) AS row_no")
        .selectExpr("*", "pmod(hash(keyword), key_blocks) AS column_no")
        .select(
            "anchor", "row_no", "column_no", "keyword", F.explode("days").alias("day")
        )
        .withColumn("key", day_key("keyword", day_label("day")))
    )
    tile_keys = ["anchor", "row_no", "column_no"]
    num_partitions = task_count(terms.sparkSession)
    left, right = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (term_side, key_side)
    )
    return left.cogroup(right).applyInArrow(_match_tile, _MATCHES)


def _match_tile(terms: pa.Table, keys: pa.Table) -> pa.Table:
    results = []
    for term in terms["term"]:
        matched = keys.select(["keyword", "day"]).filter(
            _regex_match_mask(term.as_py(), keys["key"])
        )
        results.append(matched.add_column(0, "term", pa.repeat(term, len(matched))))
    return pa.concat_tables(results).combine_chunks()


def _regex_match_mask(term: str, keys: pa.Array | pa.ChunkedArray) -> pa.Array | None:
    """Return a boolean mask of the keys that match ``term``, or ``None`` if it is not a valid regex."""
    try:
        return compute.match_substring_regex(keys, term + DAY_KEY_SEPARATOR)
    except pa.ArrowInvalid:
        try:
            pattern = re.compile(term + DAY_KEY_SEPARATOR, re.ASCII)
        except (re.error, OverflowError, RecursionError, ValueError):
            return None
        return pa.array(
            [bool(pattern.search(key)) for key in keys.to_pylist()], pa.bool_()
        )


def _substrings_sql(places: str, max_length: int | str, substr: str) -> str:
    return f"array_distinct(flatten(transform({places}, i -> transform(sequence(0, {max_length}), n -> {substr}))))"


def _count_blocks_per_anchor(df: DataFrame, block_size: int, name: str) -> DataFrame:
    return df.groupBy("anchor").agg(F.ceil(F.count("*") / block_size).alias(name))
