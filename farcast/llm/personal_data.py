"""Finding and redacting personal data with built-in functions only.

Plain rules find e-mail and IP addresses, payment card numbers and phone numbers. Where two
numbers stand side by side the rules take them for one and drop it. For such cases generators
with narrower shapes propose further spans, which may overlap each other and the rules' own,
and boosted trees over their format and context decide. The trees learn from the corpus:
proposals that the rules confirm are right, those that cut through a confirmed span or fail
their kind's check are wrong. A threshold set on all of these keeps precision high.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.boosting import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
MAX_PROPOSALS = 20_000
PRECISION = 0.99

# The rules' patterns. Possessive repetition and the condition that no earlier start is
# possible leave the matches as they are, but keep long runs of such characters linear.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Shapes of proposals: a card number in groups of four, an international and a national phone
# number, an IP address of short parts.
SHAPES = (
    ("card", r"(?<![0-9A-Za-z])[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4,7}(?![0-9A-Za-z]|\.[0-9])"),
    ("phone", r"\+[0-9]{1,3}(?:[\x20.-]?\([0-9]{1,5}\))?(?:[\x20.-]?[0-9]{2,4}){2,4}(?![0-9A-Za-z]|\.[0-9])"),
    ("phone", r"(?<![0-9A-Za-z+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z]|\.[0-9])"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?[0-9])"),
)
# Features of a proposal p in a text, and whether the score may only rise (1) or fall (-1).
FEATURES = {
    "p.checked": 1,
    "p.digits": 0,
    "p.parts": 0,
    "p.end - p.start": 0,
    "p.kind_number": 0,
    "p.opened": 0,
    "p.joined_before": -1,
    "p.joined_after": -1,
}


def quoted(pattern: str) -> str:
    """A pattern as a raw SQL string."""
    return "r'" + pattern + "'"


def matches_of(kind: str, pattern: str) -> str:
    """SQL: all matches in text with their places in code points, start from 0.

    The text between matches tells where each begins.
    """
    needs = "contains(text, '@')" if kind == "email" else "text rlike '[0-9]'"
    return f"""
        if({needs}, transform(
            array(named_struct('found', regexp_extract_all(text, {quoted(pattern)}, 0), 'gaps', split(text, {quoted(pattern)}, -1))),
            m -> zip_with(
                aggregate(
                    zip_with(slice(m.gaps, 1, size(m.found)), m.found, (g, f) -> named_struct('gap', length(g), 'size', length(f))),
                    named_struct('at', 0, 'starts', cast(array() as array<int>)),
                    (a, x) -> named_struct('at', a.at + x.gap + x.size, 'starts', concat(a.starts, array(a.at + x.gap))),
                    a -> a.starts),
                m.found,
                (s, f) -> named_struct('kind', '{kind}', 'start', s, 'end', s + length(f), 'value', f)))[0],
        cast(array() as {SPANS}))"""


def luhn(digits: str) -> str:
    """SQL: whether a string of digits passes the Luhn check."""
    digit = f"cast(substr({digits}, -i, 1) as int)"
    return f"""aggregate(sequence(1, length({digits})), 0, (total, i) -> total + if(i % 2 = 1, {digit},
        2 * {digit} - if({digit} > 4, 9, 0))) % 10 = 0"""


def passes(kind: str, value: str) -> str:
    """SQL: whether a match meets its kind's conditions."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": f"forall(split({value}, '[.]'), q -> length(ltrim('0', q)) <= 3 and cast(right(concat('0', ltrim('0', q)), 4) as int) <= 255)",
        "card": f"length({digits}) between 16 and 19 and {luhn(digits)}",
        "phone": f"length({digits}) between 8 and 15",
    }[kind]


def rule_spans() -> Column:
    """All matches of the rules that meet their conditions, by kind and place."""
    return F.expr("concat(" + ", ".join(f"filter({matches_of(k, p)}, s -> {passes(k, 's.value')})" for k, p in RULES.items()) + ")")


def with_rule_spans(docs: DataFrame) -> DataFrame:
    """docs with the column base; text must not be null."""
    return docs.withColumn("base", rule_spans())


def proposals() -> Column:
    """Spans of the shapes that aren't among the rules' own, or are needed to learn from, with
    what the trees look at and `right`: true, false or null where the rules don't tell."""
    spans = "concat(" + ", ".join(matches_of(k, p) for k, p in SHAPES) + ")"
    checked = " ".join(f"when '{k}' then {passes(k, 'p.value')}" for k in KINDS[1:])
    before, after = "substr(text, greatest(p.start - 4, 1), least(p.start, 5))", "substr(text, p.end + 1, 2)"
    return F.expr(f"""
        transform({spans}, p -> named_struct(
            'kind', p.kind, 'start', p.start, 'end', p.end, 'value', p.value,
            'checked', cast(case p.kind {checked} end as int),
            'digits', length(regexp_replace(p.value, '[^0-9]', '')),
            'parts', size(split(p.value, '[^0-9]+')),
            'kind_number', case p.kind when 'ip' then 1 when 'card' then 2 else 3 end,
            'opened', cast(left(p.value, 1) in ('+', '(') as int),
            'joined_before', cast({before} rlike '[\\\\p{{L}}_=]$|[+][0-9]{{1,3}}[ ]?$' as int),
            'joined_after', cast({after} rlike '^[\\\\p{{L}}_=]' as int),
            'right', case
                when exists(base, b -> b.kind = p.kind and b.start = p.start and b.end = p.end) then true
                when exists(base, b -> b.start < p.end and p.start < b.end) then false
                when not (case p.kind {checked} end) then false end))""")


def with_proposals(docs: DataFrame) -> DataFrame:
    return with_rule_spans(docs).withColumn("proposed", F.when(F.col("text").rlike("[0-9]{3}|[0-9][.][0-9]"), proposals()))


def sample_sizes(different: np.ndarray, n: np.ndarray, limit: int) -> np.ndarray:
    """How many of each group's n proposals to learn from, about limit in all.

    Different proposals come first, in equal shares if there are too many; repeats, such as
    those in copies of a document, share the room that is left.
    """
    repeats = n - different
    room = max(limit - different.sum(), 0)
    shares = min(1, limit / max(different.sum(), 1)), min(1, room / max(repeats.sum(), 1))
    return np.ceil(different * shares[0] + repeats * shares[1]).astype(int)


def fit_proposals(docs: DataFrame, max_proposals: int = MAX_PROPOSALS) -> tuple[Trees, float]:
    """Trees and threshold from the proposals that the rules label.

    The features take few values, so all proposals are counted by them. The trees learn from
    about max_proposals at most; the threshold is the lowest score from which on the required
    share of all labelled proposals is right, and infinite where nothing or only one kind of
    answer was found.
    """
    labelled = (
        docs.select(F.coalesce("text", F.lit("")).alias("text")).transform(with_proposals)
        .select(F.explode("proposed").alias("p")).where("p.right is not null")
        .selectExpr(*(f"cast({f} as double) as f{i}" for i, f in enumerate(FEATURES)), "p.right as right", "xxhash64(p.value, p.start, p.end) as h")
    )
    groups = [*(f"f{i}" for i in range(len(FEATURES))), "right"]
    counted = (
        labelled.groupBy("h", *groups).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*groups).agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n"))
    )
    rows = np.array(sorted(tuple(r) for r in counted.collect()), float).reshape(-1, len(groups) + 2)
    x, y, different, n = rows[:, :-3], rows[:, -3], rows[:, -2], rows[:, -1]
    taken = sample_sizes(different, n, max_proposals)
    trees = fit_trees(np.repeat(x, taken, axis=0), np.repeat(y, taken), tuple(FEATURES.values()), n_trees=12)
    if not len(trees.roots):
        return trees, float("inf")
    scores = trees.margin(x).round(6)  # in SQL the scores differ from these in later digits
    order = np.argsort(-scores, kind="stable")
    scores, right, total = scores[order], np.cumsum((y * n)[order]), np.cumsum(n[order])
    last_of_score = np.append(scores[1:] != scores[:-1], True)
    good = last_of_score & (right >= PRECISION * total) & (scores > 0)
    return trees, float(scores[np.flatnonzero(good)[-1]]) - 5e-7 if good.any() else float("inf")


def find_personal_data(docs: DataFrame, trees: Trees, threshold: float) -> DataFrame:
    """docs with base, the rules' spans, and spans, those and the proposals that the trees
    accept; both are sorted by kind and start, and a null text has none.

    Of accepted proposals that overlap a rule's span of their kind or an equal or earlier
    accepted one none is added. Columns of docs named base or spans are replaced.
    """
    score = f"({trees.sql(list(FEATURES))}) >= {threshold!r}D" if np.isfinite(threshold) else "false"
    found = with_proposals(docs.drop("base", "spans", "proposed").withColumn("text", F.coalesce("text", F.lit(""))))
    added = F.expr(f"""
        aggregate(
            array_sort(transform(
                filter(coalesce(proposed, array()), p -> not exists(base, b -> b.kind = p.kind and b.start < p.end and p.start < b.end) and {score}),
                p -> named_struct('start', p.start, 'end', p.end, 'kind', p.kind, 'value', p.value))),
            cast(array() as {SPANS}),
            (a, p) -> if(exists(a, b -> b.start < p.end and p.start < b.end), a,
                concat(a, array(named_struct('kind', p.kind, 'start', p.start, 'end', p.end, 'value', p.value)))))""")
    by_kind = ", ".join(f"array_sort(filter(together, s -> s.kind = '{k}'))" for k in KINDS)
    return (
        found.withColumn("together", F.concat("base", added))
        .withColumn("spans", F.expr(f"concat({by_kind})")).drop("together", "proposed")
    )


def spans_text(column: str) -> Column:
    return F.expr(f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def redact(docs: DataFrame, trees: Trees, threshold: float) -> DataFrame:
    """docs with each span in text replaced by its kind in brackets; all columns stay.

    Spans that overlap become one, named for the first. n_chars, where there is one, becomes
    the new length. Documents without personal data, null texts included, stay unchanged.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_chars")]
    inner = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    found = find_personal_data(inner, trees, threshold)
    pieces = F.expr("""
        aggregate(
            array_sort(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
            named_struct('at', 0, 'parts', cast(array() as array<string>)),
            (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'parts', a.parts),
                named_struct('at', s.end, 'parts', concat(a.parts, array(substr(text, a.at + 1, s.start - a.at), concat('[', upper(s.kind), ']'))))),
            a -> concat(array_join(a.parts, ''), substr(text, a.at + 1)))""")
    text = F.when(F.size("spans") > 0, pieces).otherwise(F.col("row.text"))
    changed = found.select("row", text.alias("text"), (F.size("spans") > 0).alias("found"))
    values = {c: F.col(f"row.`{c}`") for c in keep} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        values["n_chars"] = F.when(F.col("found"), F.length("text").cast(kind)).otherwise(F.col("row.n_chars"))
    return changed.select(*(values[c].alias(c) for c in docs.columns))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count personal data in all documents by kind, and list the places of all spans."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, *fit_proposals(docs))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
