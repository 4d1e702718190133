"""Personal data in texts: addresses, card and phone numbers, and redaction.

Fixed formats find the certain cases.  Further candidate spans come from broad
patterns; gradient-boosted trees judge them by their format and surroundings.
No table says what is personal data, so the trees learn from the certain cases
of all documents: written as people disguise or shorten them
("(at)", no country code) they are examples of personal data, and their digits
laid out as serial numbers, dates and order numbers are examples of harmless
text.  A threshold chosen on held-out examples keeps the precision of what the
trees add.

Everything that touches a text is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.expressions import let

KINDS = ["email", "ip", "card", "phone"]

# A match begins where the last one ended or where a run of its characters
# begins, so runs are scanned once and never retried from their middle.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Cheap signs without which a text can't hold a match.
SIGNS = {"email": "@", "phone": "+"}

AT, DOT = r"(?: ?@ ?| ?[(\[]at[)\]] ?)", r"(?:\.| ?[(\[]dot[)\]] ?)"
CANDIDATES = (
    r"(?<![0-9A-Za-z.+(-])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])"
    rf"|(?<!{LOCAL}){LOCAL}++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++"
)
ADDRESS = r"@|[(\[]at[)\]]"
# Words and signs before numbers that name a thing, not a person.
NAMES_A_THING = r"(?i)(?:#|\b(?:no|nr|id|ref|order|invoice|serial|number)\b[.:]?) ?$"
CONTEXT = 12
LEAST_PRECISION = 0.95
# Running totals and replacements work on blocks of this many matches and characters.
BLOCK, CHUNK = 64, 4096


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """``add`` of all numbers up to each one (from 0 on), block by block."""
    none = F.lit(0)
    firsts = F.sequence(none, F.greatest(F.size(values) - 1, none), F.lit(BLOCK))

    def of_blocks(blocks: Column) -> Column:
        def within(totals: Column) -> Column:
            def of_block(block: Column, i: Column) -> Column:
                before = F.aggregate(F.slice(totals, F.lit(1), i), none, add)
                return let(before, lambda begin: F.transform(block, lambda _, j: F.aggregate(F.slice(block, F.lit(1), j + 1), begin, add)))

            return F.flatten(F.transform(blocks, of_block))

        return let(F.transform(blocks, lambda block: F.aggregate(block, none, add)), within)

    return let(values, lambda v: let(F.transform(firsts, lambda first: F.slice(v, first + 1, F.lit(BLOCK))), of_blocks))


def _matches(text: Column, pattern: str) -> Column:
    """Matches with their places and surroundings: array of (start, end, value,
    before, after), places in code points."""

    def placed(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        ends = _running(F.transform(values, lambda v, i: F.char_length(F.get(gaps, i)) + F.char_length(v)), lambda a, b: a + b)

        def described(value: Column, end: Column) -> Column:
            return F.struct((end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value"))

        def with_surroundings(m: Column, i: Column) -> Column:
            before, after = F.right(F.get(gaps, i), F.lit(CONTEXT)), F.left(F.get(gaps, i + 1), F.lit(1))
            return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), before.alias("before"), after.alias("after"))

        return F.transform(F.zip_with(values, ends, described), with_surroundings)

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return let(both, lambda found: F.when(F.size(found["values"]) > 0, placed(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(places, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.char_length(_digits(value))
    if kind == "ip":
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.char_length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.expr("0") + F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def _certain(text: Column, kind: str) -> Column:
    """Matches in the fixed format of a kind."""
    sign = F.contains(text, F.lit(SIGNS[kind])) if kind in SIGNS else F.rlike(text, F.lit(r"[0-9]\.[0-9]" if kind == "ip" else r"[0-9][ -]?[0-9]"))
    return F.when(sign, F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])))


def _span(kind: Column, m: Column) -> Column:
    return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"))


def certain_spans(text: Column) -> Column:
    """Spans in the fixed formats: array of (kind, start, end), by kind, then start."""

    def of(kind: str) -> Column:
        none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
        return F.coalesce(F.transform(_certain(text, kind), lambda m: _span(F.lit(kind), m)), none)

    return F.concat(*[of(kind) for kind in KINDS])


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _apart(candidates: Column, spans: Column) -> Column:
    """The candidates that overlap none of the spans.

    Both are sorted together, a candidate by its last character, so that the
    furthest end of all spans that begin before tells whether one reaches it.
    """
    empty = F.lit(None).cast("struct<start:int,end:int,value:string,before:string,after:string>")
    entries = F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(0).alias("rank"), s["end"].alias("reach"), empty.alias("candidate"))),
        F.transform(candidates, lambda c: F.struct((c["end"] - 1).alias("at"), F.lit(1).alias("rank"), F.lit(0).alias("reach"), c.alias("candidate"))),
    )

    def judged(entries: Column) -> Column:
        reach = _running(F.transform(entries, lambda e: e["reach"]), lambda a, b: F.greatest(a, b))
        free = F.zip_with(entries, reach, lambda e, r: F.when((e["rank"] == 1) & (r <= e["candidate"]["start"]), e["candidate"]))
        return F.filter(free, lambda c: c.isNotNull())

    return F.when(F.size(candidates) > 0, let(F.array_sort(entries), judged)).otherwise(candidates)


def _features(value: Column, before: Column, after: Column) -> list[Column]:
    """Format and surroundings of a candidate, as numbers."""

    def count(pattern: str, part: Column = value) -> Column:
        return F.char_length(F.regexp_replace(part, f"[^{pattern}]", ""))

    numbers = [
        count("0-9"), F.char_length(value), count("."), count(" "), count("()"), count("-"), count("A-Za-z"),
        F.startswith(value, F.lit("+")), F.rlike(value, F.lit(ADDRESS)), F.rlike(value, F.lit("[A-Za-z]{2}$")),
        F.rlike(value, F.lit("[0-9]{3}[ .-][0-9]{4}$")), F.rlike(value, F.lit("^(?:19|20)[0-9]{2}[.-]")),
        count("0-9", before), F.rlike(before, F.lit(NAMES_A_THING)), F.rlike(after, F.lit(r"^($|[\s.,;:!?])")),
    ]
    return [n.cast("double") for n in numbers]


FEATURES = 15


def candidate_matches(text: Column) -> Column:
    """Broad matches with their places and surroundings."""
    hint = F.rlike(text, F.lit(ADDRESS + r"|[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]"))
    return F.when(hint, _matches(text, CANDIDATES)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    )


# Digits of a number laid out as serial numbers, amounts, and dates with a time.
HARMLESS = ["$1$2$3$4$5$6$7$8$9$1", "$1$2$3$4$5-$6$7$8$9$1", "$1$2$3$4-$5$6$7$8-$9$1$2$3", "$1$2.$3$4$5.$6$7$8.$9$1$2", "20$1$2-0$3-1$4 1$5.$6$7", "1$4.0$3.20$1$2 1$5.$6$7"]


def _examples(text: Column) -> Column:
    """Personal data in other spellings and harmless numbers, made from the certain
    spans of a text: array of (value, before, after, label)."""
    none = F.array().cast("array<struct<value:string,before:string,after:string,label:double>>")

    def example(value: Column, m: Column, label: float, before: Column | None = None) -> Column:
        return F.struct(value.alias("value"), (m["before"] if before is None else before).alias("before"), m["after"].alias("after"), F.lit(label).alias("label"))

    def from_phone(m: Column) -> Column:
        national = F.regexp_replace(m["value"], r"^\+[0-9]{1,3}(?:[ .-]+|(?=\())", "")
        dashed = F.regexp_replace(national, r"\(([0-9]+)\) ?", "$1-")
        digits = F.rpad(_digits(m["value"]), 9, "7")
        made = [F.regexp_replace(digits, "^" + "(.)" * 9 + ".*$", form) for form in HARMLESS]
        thing = F.lit("order no. ")
        return F.array(
            *[example(v, m, 1.0) for v in (national, dashed, F.translate(dashed, "-", " "), F.translate(m["value"], "+", ""))],
            *[example(v, m, 0.0) for v in made],
            *[example(v, m, 0.0, thing) for v in (national, dashed, made[0])],
        )

    def from_email(m: Column) -> Column:
        name, site = F.substring_index(m["value"], "@", 1), F.substring_index(m["value"], "@", -1)
        spelled = [F.concat(name, F.lit(at), F.replace(site, F.lit("."), F.lit(dot))) for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."))]
        price = F.concat((F.char_length(name) % 9 + 1).cast("string"), F.lit(" @ "), F.char_length(site).cast("string"), F.lit(".50"))
        return F.array(*[example(v, m, 1.0) for v in spelled], example(price, m, 0.0))

    made = [F.coalesce(F.flatten(F.transform(_certain(text, k), f)), none) for k, f in (("phone", from_phone), ("email", from_email))]
    return F.filter(F.concat(*made), lambda e: F.rlike(e["value"], F.lit(f"^(?:{CANDIDATES})$")))


class SpanModel:
    """Boosted trees over candidate features, as a column expression."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, features: Column) -> Column:
        """Probability that a candidate is personal data."""

        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            index, limit, left, right = node
            return F.when(features[index] <= limit, value(left)).otherwise(value(right))

        total = reduce(lambda a, b: a + b, (value(t) * w for t, w in zip(self.trees, self.weights)))
        return 1 / (1 + F.exp(-2 * total))


def _tree(node):
    """A fitted tree as nested (feature, limit, left, right) with float leaves."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit_span_model(docs: DataFrame, text: str = "text", seed: int = 5) -> SpanModel | None:
    """Learns from the certain spans of all documents.

    Examples with the same features are one row with their number as its weight, so
    what the trees are fitted to stays small however many documents there are.

    Returns None where the documents hold too few candidates of either class, or
    where no threshold reaches ``LEAST_PRECISION`` on the held-out quarter.
    """
    whole = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = whole.select(F.explode(_examples(F.col("text"))).alias("e"), F.pmod(F.xxhash64("text"), F.lit(4)).alias("fold"))
    features = _features(F.col("e.value"), F.col("e.before"), F.col("e.after"))
    rows = rows.select(
        F.col("e.label").alias("label"), (F.col("fold") == 0).alias("held_out"), *[f.alias(f"f{i}") for i, f in enumerate(features)]
    )
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight")).persist()
    counts = {(r["label"], r["held_out"]): r["n"] for r in rows.groupBy("label", "held_out").agg(F.sum("weight").alias("n")).collect()}
    if min(counts.get((label, False), 0) for label in (0.0, 1.0)) < 5 or not counts.get((1.0, True)):
        rows.unpersist()
        return None
    names = [f"f{i}" for i in range(FEATURES)]
    training = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("not held_out"))
    fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.5, seed=seed, weightCol="weight").fit(training.select("features", "label", "weight"))
    trees = [_tree(t._java_obj.rootNode()) for t in fitted.trees]
    model = SpanModel(trees, list(fitted.treeWeights), 1.0)
    step = F.floor(model.score(F.array(*names)) * 100).alias("step")
    scored = rows.where("held_out").groupBy(step).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).collect()
    rows.unpersist()
    right = total = 0.0
    threshold = None
    for r in sorted(scored, key=lambda r: -r["step"]):
        right, total = right + r["right"], total + r["all"]
        if right / total >= LEAST_PRECISION:
            threshold = r["step"] / 100
    return None if threshold is None else SpanModel(trees, model.weights, threshold)


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``certain`` and ``spans``: arrays of (kind, start, end), in code
    points with the end exclusive, by kind and start.

    ``spans`` holds the certain ones and those that the trees add beside them
    (emails and phone numbers).  A null or empty text has none.  All rows stay, and
    all columns but given ones named ``certain`` or ``spans``, which are replaced.
    """
    model = fit_span_model(docs, text)
    whole = F.coalesce(F.col(text), F.lit(""))

    def judged(certain: Column) -> Column:
        if model is None:
            return F.struct(certain.alias("certain"), certain.alias("spans"))
        likely = F.filter(
            let(candidate_matches(whole), lambda candidates: _apart(candidates, certain)),
            lambda c: let(F.array(*_features(c["value"], c["before"], c["after"])), model.score) >= model.threshold,
        )
        added = F.transform(likely, lambda c: _span(F.when(F.rlike(c["value"], F.lit(ADDRESS)), "email").otherwise("phone"), c))
        ordered = let(F.concat(certain, added), lambda both: F.concat(*[F.array_sort(of_kind(both, kind)) for kind in KINDS]))
        return F.struct(certain.alias("certain"), ordered.alias("spans"))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("certain", "spans")]
    found = docs.select(*kept, let(certain_spans(whole), judged).alias("spans"))
    return found.select(*kept, F.col("spans.certain").alias("certain"), F.col("spans.spans").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; of
    overlapping spans the first names the kind.  Null stays null."""

    def clean(chunk: Column, i: Column, placed: Column) -> Column:
        first = i * CHUNK
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def replace(done: Column, s: Column) -> Column:
            start, end = s["start"] - first, F.least(s["end"] - first, F.lit(CHUNK))
            kept = F.substring(chunk, done["at"] + 1, F.greatest(start - done["at"], F.lit(0)))
            tag = F.when(start >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
            return F.struct(F.greatest(done["at"], end).alias("at"), F.concat(done["out"], kept, tag).alias("out"))

        own = F.filter(placed, lambda s: (s["start"] < first + CHUNK) & (s["end"] > first))
        return F.aggregate(own, begin, replace, lambda d: F.concat(d["out"], F.substring(chunk, d["at"] + 1, F.lit(CHUNK))))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    whole = let(ordered, lambda placed: F.array_join(F.transform(chunks, lambda chunk, i: clean(chunk, i, placed)), ""))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
