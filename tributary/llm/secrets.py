"""Secret scanning with a ledger of what was scanned before.

Every text version is addressed by the hash of its content.  Only pairs of a
content and a rule version that the ledger lacks are scanned, and findings are
joined back to every row that holds the content.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret.

    Matches of ``pattern`` count when group ``group`` has ``least`` characters.
    ``hint`` finds texts that can hold one; raise ``version`` on any change.
    """

    kind: str
    version: int
    pattern: str
    flags: int
    group: int
    least: int
    hint: str


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", 1, ASSIGNMENT, re.IGNORECASE | re.ASCII, 2, 12, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]+", 0, 0, 16, "[0-9a-f]{16}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, 27, "PRIVATE KEY-----"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans {SPANS}"


def find_spans(texts: pa.Array, wanted: list[list[str]], rules: tuple[Rule, ...]) -> list[list[dict]]:
    """The spans in each text by the rules named ``kind:version`` for it, in code points."""
    out: list[list[dict]] = [[] for _ in wanted]
    for rule in rules:
        find, name = re.compile(rule.pattern, rule.flags), f"{rule.kind}:{rule.version}"
        for i in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint)).to_pylist():
            if name in wanted[i]:
                out[i] += [
                    {"kind": rule.kind, "start": m.start(), "end": m.end()}
                    for m in find.finditer(texts[i].as_py())
                    if len(m[rule.group]) >= rule.least
                ]
    return out


def _ledger(docs: DataFrame, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return docs.sparkSession.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_secrets(
    docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find secrets in every text, and record in the ledger what was scanned.

    Returns ``(id, blob, spans)`` for each input row, repeated rows included;
    ``spans`` are ordered by start, then as in ``rules``.  Null texts count as
    empty and other columns are ignored.  Runs that share a ledger scan only new
    contents and changed rules.
    """
    names = [f"{r.kind}:{r.version}" for r in rules]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    versions = texts.select("id", F.sha2("text", 256).alias("blob"))
    every = F.array(*map(F.lit, names))
    pending = versions.groupBy("blob").agg(F.min("id").alias("id")).withColumn("missing", every)
    if (ledger := _ledger(docs, ledger_path)) is not None:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        missing = F.array_except("missing", F.coalesce("seen", F.array().cast("array<string>")))
        pending = pending.join(seen, "blob", "left").select("blob", "id", missing.alias("missing")).where("size(missing) > 0")

    def scan(batches):
        for batch in batches:
            wanted = batch.column("missing").to_pylist()
            spans = find_spans(batch.column("text"), wanted, rules)
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("missing"), pa.array(spans, kind)], names=["blob", "rules", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    left, right = texts.withColumn("blob", F.sha2("text", 256)).alias("t"), pending.hint("shuffle_hash").alias("p")
    one_of_each = left.join(right, F.expr("t.blob = p.blob and t.id <=> p.id")).select("t.blob", "missing", "text")
    one_of_each.mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)

    found = _ledger(docs, ledger_path).where("size(spans) > 0").select("blob", F.explode("spans").alias("span"))
    place = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("span.kind"))
    # Rows with the same id and content are scanned together, so equal spans are one.
    found = found.select("blob", F.struct("span.start", place.alias("place"), "span.kind", "span.end").alias("s"))
    found = found.groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("s"))
    spans = F.transform("s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = versions.join(found, "blob", "left")
    return joined.select(F.col("id").alias(id_col), "blob", F.coalesce(spans, F.array().cast(SPANS)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span of its texts replaced by ``[secret]``.

    ``found`` is the result of ``scan_secrets`` over these rows.
    """

    @F.pandas_udf("string")
    def replace(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, a, b in zip(texts, starts, ends):
            kept, at = [], 0
            for start, end in zip(a, b) if a is not None else ():
                if start >= at:
                    kept += [text[at:start], "[secret]"]
                at = max(at, end)
            out.append("".join([*kept, text[at:]]) if kept else text)
        return pd.Series(out, dtype=object)

    by_text = found.where("size(spans) > 0").groupBy("blob").agg(F.first("spans").alias("__spans"))
    keyed = docs.withColumn("__blob", F.sha2(F.coalesce(text_col, F.lit("")), 256))
    joined = keyed.join(by_text.withColumnRenamed("blob", "__blob"), "__blob", "left")
    return joined.withColumn(text_col, replace(text_col, "__spans.start", "__spans.end")).select(*docs.columns)
