"""Personal data in texts: candidate spans, judged by boosted trees.

Strict patterns find addresses, numbers and cards that are valid by their own rules; these are
always redacted. Loose patterns propose further spans of each kind, such as a number without its
country code or an address with spelled-out signs. Boosted trees judge those by their format and by
the text around them, and a threshold per kind, set on examples the trees have not seen, selects
what is redacted as well.

Numbers side by side match as one run, so every stretch of neighbouring digit groups that has about
the right number of digits is a candidate too; of those selected, the ones inside another are dropped.

The trees learn from the corpus itself. Valid spans, also in the looser ways people write them, are
the examples to find; loose candidates that break the rules of their kind are those to leave. Numbers
are shown twice side by side as well, where each one is to be found and all other stretches are to be
left. All steps are DataFrame expressions. The fitted trees are written out as one expression too, so
texts are scanned where they lie and are never shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import let, whole_text
from corvid.session import checkpoint_root
from corvid.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_MAIL = "[A-Za-z0-9._%+-]"
#: A match may start only where no longer one could, or right after the match before it; repeats
#: are possessive where nothing can be given back. Both keep long runs of letters or digits linear.
STRICT = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?)[A-Za-z0-9-]++)*+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:[.:][0-9]++){3}+",
    "card": r"[0-9](?:[\x20.-]?[0-9])++",
    "phone": r"[(+]?[0-9][\x20()./0-9-]+[0-9]",
}
LOOSE_DIGITS = {"email": (0, 1 << 30), "ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
CONTEXT_CHARS = 24
FEATURES = ["kind", "chars", "digits", "groups", "longest_group", "first_group", "last_group", "brackets", "plus", "dots", "dashes", "blanks",
            "glued_before", "glued_after", "digits_before", "digits_after", "quote_before", "luhn"]
#: Long arrays and runs of numbers are worked on in blocks, which keeps the work in proportion to their length.
BLOCK, PIECE_GROUPS = 256, 64
TREES, DEPTH = 12, 4
#: Of the examples to leave, this share may score above the threshold: some are unlabelled finds.
FALSE_ALARMS = 0.01
#: Where those are many, the threshold still lets through all but this share of the examples to find, if they are likelier finds than not.
MISSED = 0.05


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check over a string of digits."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.ascii(c) - 48 + F.when(i % 2 == 1, F.lit(100)).otherwise(0))
    doubled = lambda d: F.when(d < 100, d).otherwise(F.when(d >= 105, 2 * (d - 100) - 9).otherwise(2 * (d - 100)))
    return F.aggregate(figures, F.lit(0), lambda a, d: a + doubled(d)) % 10 == 0


def valid(kind: str, text: Column) -> Column:
    """Whether a match of the strict pattern meets the rules of its kind."""
    if kind == "ip":
        return ~F.exists(F.split(text, r"\."), lambda p: ~p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return let(digits_of(text), lambda d: F.length(d).between(14, 19) & passes_luhn(d))
    if kind == "phone":
        return F.length(digits_of(text)).between(10, 15)
    return F.lit(True)


def valid_alone(span: Column) -> Column:
    """Whether a candidate would be a valid span if nothing stood beside it."""
    return F.coalesce(*(F.when(span.kind == i, span.span.rlike(f"^(?:{STRICT[k]})$") & valid(k, span.span)) for i, k in enumerate(KINDS)), F.lit(False))


def running(values: Column, first: Column, nothing: Column, join) -> Column:
    """``first``, then what ``join`` makes of it and the values up to each place.

    ``nothing`` changes no value it is joined with. Appending copies an array, so each block of
    values has one of its own, and the blocks' totals say where each begins.
    """
    appended = lambda block, start: F.aggregate(block, F.array(start), lambda a, v: F.array_append(a, join(F.element_at(a, -1), v)))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))

    def of(parts: Column) -> Column:
        starts = appended(F.transform(parts, lambda b: F.aggregate(b, nothing, join)), first)
        rest = lambda b, start: F.slice(appended(b, start), F.lit(2), F.size(b))
        return F.concat(F.array(first), F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), rest)))

    return let(blocks, of)


def sums(values: Column) -> Column:
    """Zero, then the sum of the values up to each place."""
    return running(values, F.lit(0), F.lit(0), lambda a, v: a + v)


def apart(found: Column, taken: Column) -> Column:
    """The spans of ``found`` that overlap none of ``taken``, by their start."""
    far = 1 << 30
    entry = lambda own: lambda s: F.struct(s.start.alias("start"), F.lit(own).alias("own"), s.end.alias("end"), s.alias("span"))
    ends = lambda every: F.transform(every, lambda e: F.when(e.own == 0, e.end).otherwise(-1))
    starts = lambda every: F.reverse(F.transform(every, lambda e: F.when(e.own == 0, e.start).otherwise(far)))

    def of(every: Column) -> Column:
        # The furthest end of those taken that start no later, and the nearest start of those that follow.
        reach = running(ends(every), F.lit(-1), F.lit(-1), lambda a, v: F.greatest(a, v))
        follow = F.reverse(running(starts(every), F.lit(far), F.lit(far), lambda a, v: F.least(a, v)))
        free = lambda r, f: F.filter(every, lambda e, i: (e.own == 1) & (F.get(r, i) <= e.start) & (F.get(f, i) >= e.end))
        return F.transform(let(reach, lambda r: let(follow, lambda f: free(r, f))), lambda e: e.span)

    every = F.array_sort(F.concat(F.transform(taken, entry(0)), F.transform(found, entry(1))))
    return F.when((F.size(found) == 0) | (F.size(taken) == 0), found).otherwise(let(every, of))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of ``(start, end, kind, span, before, after)`` of the pattern's matches, in order.

    Offsets count code points. Matches and the stretches between them are taken in two passes and
    laid end to end; most texts have no match and stop after the first.
    """
    def placed(found: Column) -> Column:
        def of(gaps: Column) -> Column:
            ends = let(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m)), sums)
            return let(ends, lambda e: F.transform(found, lambda m, i: F.struct(
                (F.get(e, i + 1) - F.length(m)).alias("start"), F.get(e, i + 1).alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
                m.alias("span"), F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)).alias("after"))))
        return let(F.split(text, pattern, -1), of)

    nothing = "array<struct<start:int,end:int,kind:int,span:string,before:string,after:string>>"
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(nothing)))


def strict_spans(text: Column) -> Column:
    """Valid matches of all strict patterns, by start and then by kind."""
    def of(kind: str) -> Column:
        return F.filter(matches(text, kind, STRICT[kind]), lambda m: valid(kind, m.span))
    return F.array_sort(F.concat(*map(of, KINDS)))


def parts_of(run: Column, least: int, most: int) -> Column:
    """Every stretch of neighbouring digit groups of ``run`` with ``least`` to ``most`` digits, as spans that may overlap.

    Numbers that stand side by side match as one run, so each stretch may be one of them. An opening
    bracket or plus sign before the first group belongs to it. A stretch has at most ``most`` groups,
    so a long run is cut into pieces, and those that begin in a piece end in the next one at the latest.
    """
    def of(pieces: Column, ends: Column) -> Column:
        return F.flatten(F.transform(pieces, lambda piece, i: let(F.struct(
            (run.start + F.get(ends, i)).alias("start"), run.kind.alias("kind"), F.concat(piece, F.coalesce(F.get(pieces, i + 1), F.lit(""))).alias("span"),
            F.when(i == 0, run.before).otherwise(F.right(F.get(pieces, i - 1), F.lit(CONTEXT_CHARS))).alias("before"),
            run.after.alias("after")), lambda window: _parts_of_window(window, least, most))))

    whole = F.length(run.span) < 2 * PIECE_GROUPS
    cut = F.regexp_extract_all(run.span, F.lit(f"(?:[^0-9]*+[0-9]++){{1,{PIECE_GROUPS}}}+"), F.lit(0))
    pieces = F.when(whole, F.array(run.span)).otherwise(cut)
    return let(pieces, lambda p: let(let(F.transform(p, lambda t: F.length(t)), sums), lambda ends: of(p, ends)))


def _parts_of_window(run: Column, least: int, most: int) -> Column:
    """The stretches that begin in the first ``PIECE_GROUPS`` digit groups of ``run``."""
    def of(gaps: Column, groups: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, 1, F.size(groups)), groups, lambda g, d: F.struct(
            F.length(g).alias("gap"), F.length(d).alias("digits"), g.rlike("[(+]$").cast("int").alias("sign")))
        first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("digits"))
        places = F.aggregate(steps, F.array(first), lambda a, s: let(F.element_at(a, -1), lambda p: F.array_append(a, F.struct(
            (p.end + s.gap - s.sign).alias("start"), (p.end + s.gap + s.digits).alias("end"), (p.digits + s.digits).alias("digits")))))
        return let(places, stretches)

    def stretches(places: Column) -> Column:
        # The first place stands for no group; it gives the digits before the first one.
        starts = F.slice(places, F.lit(2), F.least(F.size(places) - 1, F.lit(PIECE_GROUPS)))
        return F.flatten(F.transform(starts, lambda s, i: F.transform(
            F.filter(F.slice(places, i + 2, F.lit(most)), lambda e: (e.digits - F.get(places, i).digits).between(least, most)),
            lambda e: part(s.start, e.end))))

    def part(start: Column, end: Column) -> Column:
        return F.struct((run.start + start).alias("start"), (run.start + end).alias("end"), run.kind.alias("kind"),
                        F.substring(run.span, start + 1, end - start).alias("span"),
                        F.right(F.concat(run.before, F.substring(run.span, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))), F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(F.concat(F.substring(run.span, end + 1, F.lit(CONTEXT_CHARS)), run.after), F.lit(CONTEXT_CHARS)).alias("after"))

    return let(F.split(run.span, "[0-9]+", -1), lambda gaps: let(F.regexp_extract_all(run.span, F.lit("[0-9]+"), F.lit(0)), lambda groups: of(gaps, groups)))


def loose_spans(text: Column) -> Column:
    """Candidates of all loose patterns that have about the number of digits their kind has; they may overlap."""
    def of(kind: str) -> Column:
        least, most = LOOSE_DIGITS[kind]
        digits = lambda m: F.length(digits_of(m.span))
        found = matches(text, kind, LOOSE[kind])
        if kind in ("card", "phone"):
            return F.flatten(F.transform(F.filter(found, lambda m: digits(m) >= least), lambda m: parts_of(m, least, most)))
        return F.filter(found, lambda m: digits(m).between(least, most))
    return F.concat(*map(of, KINDS))


def features(span: Column) -> Column:
    """Array of the numbers that describe a candidate, in the order of ``FEATURES``."""
    text, before, after = span.span, span.before, span.after
    count = lambda signs: F.length(text) - F.length(F.regexp_replace(text, signs, ""))
    yes = lambda c: F.coalesce(c.cast("int"), F.lit(0))

    def of(groups: Column) -> Column:
        sizes = F.transform(groups, lambda g: F.length(g))
        values = [span.kind, F.length(text), count("[0-9]"), F.size(groups), F.coalesce(F.array_max(sizes), F.lit(0)),
                  F.coalesce(F.get(sizes, F.lit(0)), F.lit(0)), F.coalesce(F.get(sizes, F.size(groups) - 1), F.lit(0)), count(r"[()\[\]]"), count(r"\+"), count(r"\."), count("-"), count(" "),
                  yes(before.rlike(r"[\p{L}\p{N}_]$")), yes(after.rlike(r"^[\p{L}\p{N}_]")), F.length(digits_of(before)), F.length(digits_of(after)),
                  yes(before.rlike("""["'=:]\\s*$""")), yes(passes_luhn(digits_of(text)))]
        return F.array(*(v.cast("double") for v in values))

    return let(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), of)


def rewritten(span: Column) -> Column:
    """Ways in which people write a valid span: as it is, since it may be part of a longer run, and others."""
    kind, text = span.kind, span.span
    digits = digits_of(text)
    national = F.right(digits, F.lit(10))
    parts = [F.substring(national, 1, 3), F.substring(national, 4, 3), F.substring(national, 7, 4)]
    card = F.regexp_replace(digits, "(.{4})(?=.)", "$1.")
    other = (F.when(kind == 0, F.array(F.replace(text, F.lit("@"), F.lit(" (at) ")), F.replace(F.replace(text, F.lit("@"), F.lit("[at]")), F.lit("."), F.lit("[dot]"))))
             .when(kind == 2, F.array(text, card))
             .when(kind == 3, F.array(text, F.concat_ws("-", *parts), F.concat(F.lit("("), parts[0], F.lit(") "), parts[1], F.lit("-"), parts[2]), F.concat_ws(".", *parts)))
             .otherwise(F.array(text)))
    return F.transform(other, lambda t: F.struct(span.start, span.end, kind.alias("kind"), t.alias("span"), span.before, span.after))


def with_neighbour(span: Column) -> Column:
    """``(span, label)``: the span as one to find and, for numbers, the candidates of the span written twice in a row."""
    size = F.length(span.span)
    twice = F.struct(F.lit(0).alias("start"), (2 * size + 1).alias("end"), span.kind.alias("kind"),
                     F.concat(span.span, F.lit(" "), span.span).alias("span"), span.before, span.after)
    whole = lambda c: (c.end - c.start == size) & ((c.start == 0) | (c.start == size + 1))
    parts = lambda kind: F.transform(parts_of(twice, *LOOSE_DIGITS[kind]), lambda c: F.struct(c.alias("span"), whole(c).cast("double").alias("label")))
    alone = F.array(F.struct(span.alias("span"), F.lit(1.0).alias("label")))
    return F.when(span.kind == 2, F.concat(alone, parts("card"))).when(span.kind == 3, F.concat(alone, parts("phone"))).otherwise(alone)


def left_beside(span: Column) -> Column:
    """``(span, label)``: a candidate to leave and, for numbers, the same one with a copy before or after it."""
    of = lambda before, after: F.struct(F.struct(span.start, span.end, span.kind.alias("kind"), span.span.alias("span"), before.alias("before"),
                                                 after.alias("after")).alias("span"), F.lit(0.0).alias("label"))
    before = F.right(F.concat(span.before, span.span, F.lit(" ")), F.lit(CONTEXT_CHARS))
    after = F.left(F.concat(F.lit(" "), span.span, span.after), F.lit(CONTEXT_CHARS))
    alone = F.array(of(span.before, span.after))
    return F.when(span.kind >= 2, F.concat(alone, F.array(of(before, span.after), of(span.before, after)))).otherwise(alone)


def examples(texts: DataFrame) -> DataFrame:
    """``(x, label, part)``: described candidates of the column ``text``; part 1 sets the thresholds."""
    # Parts of a run that would be valid on their own are neither sure finds nor examples to leave.
    doubtful = F.filter("loose", valid_alone)
    found = texts.select(strict_spans(F.col("text")).alias("strict"), loose_spans(F.col("text")).alias("loose"))
    labelled = found.select(F.explode(F.concat(
        F.flatten(F.transform(F.flatten(F.transform("strict", rewritten)), with_neighbour)),
        F.flatten(F.transform(apart(F.col("loose"), F.concat("strict", doubtful)), left_beside)))).alias("e"))
    return labelled.select(features(F.col("e.span")).alias("x"), F.col("e.label").alias("label"), F.pmod(F.xxhash64("e.span"), F.lit(2)).alias("part"))


def tree_expression(node, x: Column) -> Column:
    """A fitted regression tree as nested conditions on the array ``x``."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(x, F.lit(split.featureIndex())) <= float(split.threshold()), tree_expression(node.leftChild(), x)).otherwise(
        tree_expression(node.rightChild(), x))


class SpanJudge:
    """Boosted trees and a threshold per kind; without examples of both labels nothing is selected.

    All examples of the texts count. Those described by the same numbers are one row, weighted by how many they are.
    """

    def __init__(self, texts: DataFrame):
        every = examples(texts).groupBy("x", "label", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        self.model: GBTClassificationModel | None = None
        self.thresholds: dict[int, float] = {}
        fit = every.filter("part = 0")
        if fit.select("label").distinct().count() < 2:
            return
        wide = fit.select("label", F.col("n").cast("double").alias("weight"), *(F.get("x", F.lit(i)).alias(n) for i, n in enumerate(FEATURES)))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(wide)
        self.model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(rows)
        held = every.filter("part = 1").select(F.get("x", F.lit(0)).cast("int").alias("kind"), "label", "n", self.score(F.col("x")).alias("score"))
        limits = held.groupBy("kind").agg(F.percentile(F.when(F.col("label") == 0, F.col("score")), 1 - FALSE_ALARMS, F.col("n")).alias("limit"),
                                          F.percentile(F.when(F.col("label") == 1, F.col("score")), MISSED, F.col("n")).alias("least"))
        # Scores are sums over few leaves, so many are equal; those at the least score pass too.
        self.thresholds = {r.kind: max(0.0, min(r.limit or 0.0, r.least - 1e-9)) for r in limits.collect() if r.least is not None}

    def score(self, x: Column) -> Column:
        trees = zip(self.model.trees, self.model.treeWeights)
        return sum((F.lit(float(w)) * tree_expression(t._call_java("rootNode"), x) for t, w in trees), F.lit(0.0))

    def selects(self, span: Column) -> Column:
        if not self.thresholds:
            return F.lit(False)
        limit = F.coalesce(*(F.when(span.kind == k, F.lit(v)) for k, v in self.thresholds.items()), F.lit(float("inf")))
        return let(features(span), lambda x: self.score(x) > limit)


def outermost(found: Column) -> Column:
    """The spans without those that lie inside another one of their kind."""
    reach = lambda s: F.shiftleft(s.kind.cast("long"), 32) + s.end

    def of(ordered: Column) -> Column:
        # The furthest end before each span; kinds come one after the other.
        none = F.lit(-1).cast("long")
        upto = let(F.transform(ordered, reach), lambda ends: running(ends, none, none, lambda a, v: F.greatest(a, v)))
        return let(upto, lambda u: F.filter(ordered, lambda s, i: reach(s) > F.get(u, i)))

    by_place = F.array_sort(F.transform(found, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), (-s.end).alias("back"), s.alias("own"))))
    return let(F.transform(by_place, lambda s: s.own), of)


def spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, strict, more)``: valid spans, and those the trees add where no valid one lies.

    A null text is empty and has no spans. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    judge = SpanJudge(rows)
    found = rows.select("doc_id", "text", strict_spans(F.col("text")).alias("strict"), loose_spans(F.col("text")).alias("loose"))
    return found.select("doc_id", "text", "strict", outermost(F.filter(apart(F.col("loose"), F.col("strict")), judge.selects)).alias("more"))


def redacted(found: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with every span of ``spans`` replaced by its kind in brackets."""
    every = F.array_sort(F.concat("strict", "more"))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    done = F.aggregate(every, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda a, s: F.when(s.end <= a["at"], a).otherwise(F.struct(
        F.concat(a.out, F.when(s.start >= a["at"], F.concat(F.substring(F.col("text"), a["at"] + 1, s.start - a["at"]), F.get(names, s.kind))).otherwise("")).alias("out"),
        s.end.alias("at"))))
    return found.select("doc_id", let(done, lambda a: F.concat(a.out, F.substring(F.col("text"), a["at"] + 1, F.length("text")))).alias("text"))


def listed(every: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(every, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = spans(read_table(spark, data_dir, "documents"))
    number = lambda k: F.size(F.filter("strict", lambda s: s.kind == KINDS.index(k))).cast("long").alias(f"n_{k}")
    in_order = lambda spans_: F.array_sort(F.transform(spans_, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(in_order(F.col("strict"))), 256).alias("base_sha256"),
                        listed(in_order(F.concat("strict", "more"))).alias("spans"))
