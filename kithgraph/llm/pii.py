"""Finding personal data: validated seed entities, and further identifiers that appear in the same contexts.

Rules find the seeds: e-mail and IP addresses, card and phone numbers. The words around any token that
looks like an identifier are its *patterns*. Patterns and distinct values form a bipartite graph, on which
confidence is passed back and forth as in Snowball (Agichtein and Gravano, 2000). If seeds keep following
``contact:``, a customer number after ``contact:`` is found too, and in turn vouches for its other contexts.

Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.documents import row_key, text_or_empty
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, materialize, stage

DISCOVERED_KIND = "identifier"
_CONTEXT_CHARACTERS = 48


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(character: Column, place: Column) -> Column:
        product = character.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class Rule:
    """How to find one kind of entity: leftmost matches of ``pattern`` that pass ``check``.

    ``hint`` is part of every match and quick to search for, which spares most texts the pattern.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)


# The look-behinds and possessive repeats change no match. They keep time and stack linear on long runs.
# A run of fewer than 12 digits can be no card number, and is left for the patterns to judge.
SEED_RULES = (
    Rule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip", r"\.[0-9]++\.[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11}",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
# What a pattern may discover: six or more letters, digits and inner connectors, with a digit or an at sign.
_CANDIDATE_RULE = Rule(
    DISCOVERED_KIND,
    "[0-9@]",
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._@/+-])(?=[A-Za-z]*+(?:[._/+-][A-Za-z]++)*+(?:[._/+-]?[0-9]|@[A-Za-z0-9]))"
    r"[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+",
    lambda value: F.length(value) >= 6,
)
_RULES = (*SEED_RULES, _CANDIDATE_RULE)
_CANDIDATE_RULE_INDEX = _RULES.index(_CANDIDATE_RULE)


@dataclass(frozen=True)
class PiiFindings:
    """``documents`` has each row's ``doc_id`` and ``spans``. ``patterns`` has the learned ones with their scores."""

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    documents: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.8,
    min_support: int = 5,
) -> PiiFindings:
    """Find seeds in every whole text, and bootstrap from them for up to ``iterations`` generations.

    A pattern's confidence is the mean confidence of all distinct values that it occurs with, plus one
    imagined miss. Seeds count 1. Matches that failed their rule's check count 0 and are never reported.
    A pattern with ``min_confidence`` and ``min_support`` known values passes its confidence on to the others.

    Spans have ``kind``, ``start``, ``end`` and ``confidence``, count code points with the end excluded, and
    are sorted by start and then in the order of the rules. Seeds of different kinds may overlap; a
    `DISCOVERED` span overlaps no other. A null or empty text has no spans. Null ids pass through, and repeated
    rows each get a result row but add no evidence.
    """
    texts = documents.select(row_key(), text_or_empty().alias("text"))
    mentions = stage(_extract_mentions(texts))
    values, patterns = _bootstrap(
        mentions.rows, iterations, min_confidence, min_support
    )

    seeds = mentions.rows.filter("is_seed").withColumn("confidence", F.lit(1.0))
    candidates = mentions.rows.filter(F.col("rule") == _CANDIDATE_RULE_INDEX)
    discovered = HotKeys.find(candidates, "value", at_most=mentions.count).join(
        candidates, values, "value"
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "rule", "end", "confidence"))
    )
    found = materialize(
        seeds.unionByName(discovered).groupBy("row_key").agg(in_order.alias("spans"))
    )

    def named(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in _RULES])[span["rule"]]
        return F.struct(
            kind.alias("kind"),
            *[span[name].alias(name) for name in ("start", "end", "confidence")],
        )

    spans = F.coalesce(F.transform("spans", named), F.array()).alias("spans")
    return PiiFindings(
        texts.select("row_key")
        .join(found, "row_key", "left")
        .select("row_key.doc_id", spans),
        patterns,
    )


def _find_rule_matches(texts: DataFrame) -> DataFrame:
    """Every match of every ``rule`` with its ``serial`` number, its context, and the ``gap`` since the last."""

    def scan(rule: Rule) -> Column:
        values = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        gaps = F.split("text", rule.pattern)
        return F.when(
            F.col("text").rlike(rule.hint),
            F.struct(values.alias("values"), gaps.alias("gaps")),
        )

    def in_context(value: Column, serial: Column) -> Column:
        before = F.col("scan.gaps")[serial]
        after = F.col("scan.gaps")[serial + 1]
        return F.struct(
            serial.alias("serial"),
            value.alias("value"),
            F.length(before).alias("gap"),
            F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    promising = texts.filter(F.col("text").rlike(_CANDIDATE_RULE.hint))
    scans = promising.select(
        "row_key", F.posexplode(F.array(*map(scan, _RULES))).alias("rule", "scan")
    )
    return scans.select(
        "row_key", "rule", F.inline(F.transform("scan.values", in_context))
    ).distinct()


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Seeds, failed seeds, and the candidates that overlap neither, with their place and their ``patterns``."""
    document = Window.partitionBy("row_key")
    length = F.length("value")
    so_far = (
        Window.partitionBy("row_key", "rule")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    passes = F.coalesce(
        *[
            F.when(F.col("rule") == at, rule.check(F.col("value")))
            for at, rule in enumerate(_RULES)
        ]
    )
    placed = (
        _find_rule_matches(texts)
        .repartition("row_key")
        .withColumns(
            {"end": F.sum(F.col("gap") + length).over(so_far), "passes": passes}
        )
        .withColumn("start", F.col("end") - length)
    )

    by_rule = F.col("rule") != _CANDIDATE_RULE_INDEX
    last_end = F.max(F.when(by_rule, F.col("end"))).over(document.orderBy("start"))
    next_start = F.min(F.when(by_rule, F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    is_seed = (by_rule & F.col("passes")).alias("is_seed")
    return (
        placed.withColumn("overlaps", overlaps)
        .filter(by_rule | (F.col("passes") & ~F.col("overlaps")))
        .select(
            "row_key",
            "rule",
            "start",
            "end",
            "value",
            is_seed,
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """One word to the left, two to the left, two to the right, and one on each side, as far as there are any."""
    word = r"[\p{L}\p{N}]++"
    between = r"[^\p{L}\p{N}\n]++"

    def words(side: str, pattern: str) -> Column:
        return F.lower(F.regexp_substr(F.col(side), F.lit(pattern)))

    left, two_left = (
        words("before", rf"(?:{word}{between}){{{count}}}\z") for count in (1, 2)
    )
    right, two_right = (
        words("after", rf"\A(?:{between}{word}){{{count}}}") for count in (1, 2)
    )
    slot = F.lit("<>")
    shapes = [(left, slot), (two_left, slot), (slot, two_right), (left, slot, right)]
    return F.array_compact(F.array(*[F.concat(*shape) for shape in shapes]))


def _bootstrap(
    mentions: DataFrame, iterations: int, min_confidence: float, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """The ``confidence`` of each discovered ``value``, and of each ``pattern`` that is trusted in the end."""
    edges = stage(
        mentions.withColumn("pattern", F.explode("patterns"))
        .groupBy("pattern", "value")
        .agg(
            F.max("is_seed").alias("is_seed"),
            (F.min("rule") == _CANDIDATE_RULE_INDEX).alias("is_candidate"),
        )
    )
    # Seeds never change, so their share of each pattern's evidence is summed once.
    totals = edges.rows.groupBy("pattern").agg(
        F.count("*").alias("values"), F.count_if("is_seed").alias("seeds")
    )
    totals = materialize(totals.filter(F.col("values") >= min_support))
    open_edges = edges.rows.filter("is_candidate").select("pattern", "value")
    common_values = HotKeys.find(open_edges, "value", at_most=edges.count)
    common_patterns = HotKeys.find(open_edges, "pattern", at_most=edges.count)

    def trusted_patterns(values: Staged) -> DataFrame:
        votes = common_values.join(open_edges, values.rows, "value").groupBy("pattern")
        votes = votes.agg(
            F.count("*").alias("voters"), F.sum("confidence").alias("votes")
        )
        scored = (
            totals.join(votes, "pattern", "left")
            .fillna(0)
            .select(
                "pattern",
                (F.col("seeds") + F.col("voters")).alias("support"),
                # Decimals add up to the same in any order, so reruns agree even at the threshold.
                ((F.col("seeds") + F.col("votes")) / (F.col("values") + 1))
                .cast("decimal(7, 6)")
                .alias("confidence"),
            )
        )
        return materialize(
            scored.filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )

    values = stage(
        open_edges.select("value", F.lit(0).alias("confidence")).limit(0),
        total=F.sum("confidence"),
    )
    patterns = trusted_patterns(values)
    for _ in range(iterations):
        before = values.metrics["total"]
        vouched = common_patterns.join(open_edges, patterns, "pattern").groupBy("value")
        values = values.replaced_by(
            vouched.agg(F.max("confidence").alias("confidence")),
            total=F.sum("confidence"),
        )
        if values.metrics["total"] == before:
            break
        patterns = trusted_patterns(values)
    as_double = F.col("confidence").cast("double")
    return values.rows.withColumn("confidence", as_double), patterns.withColumn(
        "confidence", as_double
    )
