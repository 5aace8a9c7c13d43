"""Secret scanning with a ledger of texts already scanned.

Every text is addressed by the SHA-256 of its content, so a text that many documents or versions hold
is one blob. A ledger, a Parquet folder that each run appends to, records which rules in which version
have seen which blob. A run scans only blobs that some rule has not seen yet, and joins the ledger's
findings back to every document that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import broadcast_if_small
from tillroll.session import materialize

SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob binary, rule string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; a match counts if its ``group`` has ``least`` characters.

    Raise ``version`` whenever the rule changes: known texts are then scanned with it again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version}"

    def spans(self, find: re.Pattern, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in find.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", 2, r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("jwt", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
)


def scan_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``blob`` (the text's SHA-256) and ``spans`` (kind, start and end in code points) to each row.

    ``ledger`` is the folder of the ledger; it is made if missing. A null text counts as an empty one, which
    holds no secret. Repeated rows and texts are scanned once and all get the findings. Other columns stay;
    one named ``blob`` or ``spans`` is replaced. Runs on the same ledger must follow one another; a text that
    two runs scan at once is recorded twice, with the same findings.
    """
    spark = docs.sparkSession
    names = [r.name for r in rules]
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    addressed = docs.withColumn("blob", F.unhex(F.sha2(body.cast("binary"), 256)))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = (spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin(names))
             .groupBy("blob").agg(F.collect_set("rule").alias("seen")))

    texts = addressed.select("blob", body.alias("text")).mapInArrow(_first_of_each, "blob binary, text string")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())
    (texts.join(known, "blob", "left").filter(F.col("seen").isNull() | (F.size("seen") < len(names)))
     .repartition(partitions, "blob").mapInArrow(_scanner(rules), LEDGER)
     .write.mode("append").parquet(ledger))

    order = F.array(*(F.lit(r.kind) for r in rules))
    found = (spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin(names) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"])
             .select("blob", F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("s.start"), F.array_position(order, F.col("s.kind")).alias("place"), F.col("s.end"), F.col("s.kind")))).alias("s"))
             .select("blob", F.transform("s", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans")))
    return (addressed.drop("spans").join(broadcast_if_small(materialize(found)), "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop texts that this partition has sent already, so a much-copied text isn't shuffled once per copy."""
    sent: set[bytes] = set()
    for batch in batches:
        keep = []
        for i, blob in enumerate(batch.column(0).to_pylist()):
            if blob not in sent:
                sent.add(blob)
                keep.append(i)
        yield batch.take(pa.array(keep, pa.int64()))


def _scanner(rules: tuple[Rule, ...]):
    """Scan each blob of a partition once with the rules that have not seen it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [(r, re.compile(r.pattern)) for r in rules]
        done: set[bytes] = set()
        for batch in batches:
            blobs, names, spans = [], [], []
            for blob, text, seen in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "seen")), strict=True):
                if blob in done:
                    continue
                done.add(blob)
                for rule, find in finders:
                    if rule.name not in (seen or ()):
                        blobs.append(blob)
                        names.append(rule.name)
                        spans.append([{"kind": rule.kind, "start": a, "end": b} for a, b in rule.spans(find, text)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), pa.array(names, pa.string()), pa.array(spans, kind)],
                                             names=["blob", "rule", "spans"])

    return scan


def span_text(spans: str, kinds: tuple[str, ...] | None = None):
    """Spans as ``kind:start:end``, comma-joined; ``kinds`` restricts them."""
    column = F.col(spans)
    if kinds:
        column = F.filter(column, lambda s: s.kind.isin(*kinds))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def text_digest(text: str) -> str:
    """The address of a text, as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()
