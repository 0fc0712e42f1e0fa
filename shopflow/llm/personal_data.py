"""Find and redact personal data: format rules, and boosted trees for what they miss.

Four kinds have strict formats with checks of their own: email addresses, IPv4
addresses, payment cards and phone numbers.  Spans that pass are always personal data.

Around them, loose generators propose many more, overlapping spans: any longer group of
digits, any two names joined by a sign for "at".  Gradient-boosted trees score these
candidates by their format and by what stands around them.  They learn from candidates
that the strict rules confirm against those they don't, drawn for each kind on its own so
that rare kinds count too.  Every kind has a threshold, set on all candidates that were not
drawn, above which nearly all are confirmed ones.
Candidates above it are personal data written in a way that the rules don't know.

Everything is a column expression, the trees included, so texts never leave Spark's own
operators.  Positions count code points.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAIN_ROWS = 10_000
PRECISION = 0.98
LEAST_CONFIRMED = 50
TREES = 15
DEPTH = 3
BINS = 1000
# Code points that are searched together for overlaps, or cut out together, and spans that are replaced together.
STRETCH, PIECE, GROUP = 8192, 1024, 64

# The strict formats.  Possessive quantifiers and look-behinds keep matching linear in the
# text's length; they find the same leftmost spans as the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    [0-9]+(\.[0-9]+){3}
#   [0-9]([ -]?[0-9])+ of 13 to 19 digits                \+[0-9][ ().0-9-]+[0-9]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# The loose generators.
NAMES = (
    r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[(\[]at[)\]] ?| ?@ ?)[A-Za-z0-9-]{2,63}+"
    r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{2,63}+)*+"
)
DIGITS = r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9]){6,40}+"
CUES = r"(?i)(?:mail|write|contact|phone|tel|call|mobile|fax|card|visa|pay|account|host|server|addr)[^ ]{0,8}[ :=]{0,3}$"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), body)[0]


def running_totals(steps: Column, block: int = 64) -> Column:
    """Running totals of an array of numbers, in blocks so that long arrays stay cheap."""

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x))

    def blocked(values: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda i: F.slice(values, i * block + 1, block)
        )
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, x: acc + x))
        starts = F.slice(totals(sums, F.lit(0)), F.lit(1), F.size(sums))
        return F.flatten(F.zip_with(blocks, starts, lambda b, s: F.slice(totals(b, s), F.lit(2), F.size(b))))

    return _let(steps, blocked)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: start, end, found text, and what stands before and after."""

    def placed(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
            return F.transform(
                F.arrays_zip(running_totals(steps).alias("end"), found.alias("found"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(found)).alias("next")),
                lambda m: F.struct(
                    (m["end"] - F.length(m["found"])).alias("start"),
                    m["end"].alias("end"),
                    m["found"].alias("found"),
                    F.right(m["gap"], F.lit(24)).alias("before"),
                    F.left(m["next"], F.lit(2)).alias("after"),
                ),
            )

        # One more gap than matches: the last belongs to no match.
        return _let(F.split(text, pattern, -1), lambda gaps: F.slice(with_gaps(gaps), F.lit(1), F.size(found)))

    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string,before:string,after:string>>)")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


def strict_spans(text: Column) -> Column:
    """Spans that pass the strict rules, by kind and then by start."""
    no_text = F.lit("")
    kept = [
        matches(F.when(F.contains(text, F.lit("@")), text).otherwise(no_text), EMAIL),
        F.filter(matches(text, IP), lambda m: m["found"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        F.filter(matches(text, CARD), lambda m: F.call_function("luhn_check", F.translate(m["found"], " -", ""))),
        F.filter(matches(F.when(F.contains(text, F.lit("+")), text).otherwise(no_text), PHONE), lambda m: _digits(m["found"]).between(9, 15)),
    ]
    return F.concat(*[F.transform(k, functools.partial(_span, i)) for i, k in enumerate(kept)])


def _span(kind: int, m: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))


def candidates(text: Column) -> Column:
    """Spans that the loose generators propose, with their kind and features ``x``."""
    named = F.when(text.rlike(r"@|[(\[]at[)\]]"), text).otherwise(F.lit(""))

    def described(kind: Column, m: Column) -> Column:
        found, before, after = m["found"], m["before"], m["after"]
        counts = [F.length(F.regexp_replace(found, f"[^{c}]", "")) for c in ("0-9", "A-Za-z", ".", " ", "-", "()", "+", "@")]
        around = [
            before.rlike(r"[\w]$"),
            before.rlike(r"[:=#]\s?$"),
            before.rlike(CUES),
            after.rlike(r"^\w"),
            after.rlike(r"^[.,;)]?\s?$|^[.,;)]?\s"),
        ]
        x = F.array(kind.cast("double"), F.length(found).cast("double"), *[c.cast("double") for c in (*counts, *around)])
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), x.alias("x"))

    def digit_kind(m: Column) -> Column:
        dotted = m["found"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$")
        return F.when(dotted, F.lit(1)).when(_digits(m["found"]) >= 13, F.lit(2)).otherwise(F.lit(3))

    return F.concat(
        F.transform(matches(named, NAMES), lambda m: described(F.lit(0), m)),
        F.transform(matches(text, DIGITS), lambda m: described(digit_kind(m), m)),
    )


def _near(spans: Column, text: Column) -> Column:
    """Per stretch of the text, the spans that reach into it."""
    stretches = F.sequence(F.lit(0), F.floor(F.length(text) / STRETCH).cast("int"))
    # Bound to a name, or the spans would be looked for again for every stretch.
    return _let(spans, lambda found: F.transform(
        stretches, lambda i: F.filter(found, lambda s: (s["start"] < (i + 1) * STRETCH) & (s["end"] > i * STRETCH))
    ))


def _touches(near: Column, c: Column) -> Column:
    """Whether a candidate overlaps any span, given the spans near each stretch of the text."""
    first, last = (F.floor(at / STRETCH).cast("int") for at in (c["start"], c["end"] - 1))
    return F.exists(F.slice(near, first + 1, last - first + 1), lambda spans: F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested tuples, and the least margin per kind; without trees, nothing is added."""

    trees: tuple = ()
    thresholds: dict[int, float] = field(default_factory=dict)

    def margin(self, x: Column) -> Column:
        return functools.reduce(lambda a, b: a + b, [F.lit(w) * _tree(t, x) for w, t in self.trees])


def _tree(node: tuple, x: Column) -> Column:
    if len(node) == 1:
        return F.lit(node[0])
    feature, threshold, left, right = node
    return F.when(x[feature] <= threshold, _tree(left, x)).otherwise(_tree(right, x))


def _read_trees(model: GBTClassificationModel) -> tuple:
    def read(node) -> tuple:
        if node.getClass().getSimpleName() == "LeafNode":
            return (node.prediction(),)
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return tuple((w, read(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees))


def fit(docs: DataFrame, rows: int = TRAIN_ROWS) -> SpanModel:
    """Learn from up to ``rows`` candidates of each kind, half of them confirmed, chosen by hash.

    All others set the thresholds, at least a third.  A kind with too few confirmed ones gets
    no threshold, and without both confirmed and other candidates there are no trees.
    """
    spans = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", strict_spans(F.col("text")).alias("sure")
    )
    labelled = _let(_near(F.col("sure"), F.col("text")), lambda near: F.transform(
        candidates(F.col("text")), lambda c: c.withField("label", _touches(near, c).cast("double"))
    ))
    every = spans.select("doc_id", F.explode(labelled).alias("c")).select(
        "c.kind", "c.x", "c.label", F.xxhash64("doc_id", "c.start", "c.end").alias("h")
    )
    # The least hash of each slot: a sample of bounded size for every kind and label in one pass.
    slot = F.pmod(F.xxhash64("h"), F.lit(max(rows // 2, 1)))
    least = every.where(F.pmod("h", F.lit(3)) > 0).groupBy("kind", "label", slot.alias("slot")).agg(F.min(F.struct("h", "x")).alias("c"))
    drawn = least.select("label", "c.h", "c.x").persist()
    try:
        if drawn.select("label").distinct().count() < 2:
            return SpanModel()
        training = drawn.coalesce(1).sortWithinPartitions("h", "x", "label").select("label", array_to_vector("x").alias("features"))
        trees = _read_trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(training))
        others = every.join(F.broadcast(drawn.select("h")), "h", "left_anti")
        scored = others.select("kind", "label", _bin(SpanModel(trees).margin(F.col("x"))).alias("bin"))
        # At most one row per kind and bin.
        bins = scored.groupBy("kind", "bin").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    finally:
        drawn.unpersist()
    return SpanModel(trees, _thresholds(bins))


def _bin(margin: Column) -> Column:
    return F.floor(margin * BINS)


def _thresholds(bins: list) -> dict[int, float]:
    """Per kind the lowest margin from which on enough candidates are confirmed ones."""
    out = {}
    for kind in range(len(KINDS)):
        right = n = 0
        for row in sorted((b for b in bins if b.kind == kind), key=lambda b: -b.bin):
            right, n = right + row.right, n + row.n
            if right >= LEAST_CONFIRMED and right >= PRECISION * n:
                out[kind] = row.bin / BINS
    return out


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``sure`` (strict spans) and ``spans`` (these and the added ones, in order).

    A null text has none.  Input columns of these two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumn("sure", strict_spans(text))
    if not model.thresholds:
        return out.withColumn("spans", F.col("sure"))

    def added(near: Column, c: Column) -> Column:
        enough = functools.reduce(
            lambda a, b: a | b, [(c["kind"] == kind) & (_bin(model.margin(c["x"])) >= round(t * BINS)) for kind, t in model.thresholds.items()]
        )
        return ~_touches(near, c) & enough

    chosen = _let(_near(F.col("sure"), text), lambda near: F.filter(candidates(text), lambda c: added(near, c)))
    more = F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return out.withColumn("spans", F.array_sort(F.concat("sure", more)))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from start to end, put together from pieces of equal length."""
    first, last = (F.floor(at / PIECE).cast("int") for at in (start, end))
    inner = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    across = F.concat(F.get(pieces, first).substr(start % PIECE + 1, F.lit(PIECE)), inner, F.coalesce(F.left(F.get(pieces, last), end % PIECE), F.lit("")))
    return F.when(start >= end, "").when(first == last, F.get(pieces, first).substr(start % PIECE + 1, end - start)).otherwise(across)


def _covered(spans: Column, pieces: Column, length: Column) -> Column:
    """The text with its spans, in order of start, replaced by their kinds.

    Spans are taken in groups whose results are joined at once, and text is cut from short
    pieces, so the work grows with the text and not with its square.
    """
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        label = F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))
        fresh = F.concat(_between(pieces, acc["at"], s["start"]), label)
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.array_append(acc["out"], fresh)).otherwise(acc["out"]).alias("out"),
        )

    def group(acc: Column, i: Column) -> Column:
        own = F.aggregate(F.slice(spans, i * GROUP + 1, GROUP), F.struct(acc["at"].alias("at"), start["out"].alias("out")), step)
        return _let(own, lambda g: F.struct(g["at"].alias("at"), F.array_append(acc["out"], F.array_join(g["out"], "")).alias("out")))

    groups = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / GROUP).cast("int"))
    return F.aggregate(groups, start, group, lambda acc: F.concat(F.array_join(acc["out"], ""), _between(pieces, acc["at"], length)))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    Where spans overlap, the one that starts first names the kind and all are covered.
    """

    by_start = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    redacted = _let(F.struct(by_start.alias("spans"), pieces.alias("pieces")), lambda v: _covered(v["spans"], v["pieces"], F.length("text")))
    found = find_spans(docs.select(F.struct("*").alias("doc"), "text"), model)
    found = found.select("doc", F.when(F.size("spans") > 0, redacted).otherwise(F.col("text")).alias("text"))
    return found.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the strict spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, fit(docs))
    counts = [F.size(F.filter("sure", functools.partial(lambda i, s: s["kind"] == i, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("sure")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
