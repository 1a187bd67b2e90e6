"""Leaked credentials in documents, found by their form or by the company they keep.

Long assigned secrets, access keys and long hexadecimal strings are reported on
their own.  A login name, a short password, a bare key or a service address is
harmless text on its own.  These are reported only where the parts of a credential
stand together: each part looks for complementary parts within its scope.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_chunks, read_table

# Kinds in the order in which parts with the same start are listed; the first three need no company.
KINDS = ["assign", "access", "hex", "login", "weak", "endpoint"]
STRONG = KINDS[:3]
# Parts belong together within so many characters, unless an empty line lies between them.
SCOPE = 400

_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNED = re.compile(rf"(password|passwd|secret|token|api_?key){_SIGN}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_LOGIN = re.compile(rf"(?<![A-Za-z])(?:user(?:_?name|_?id)?|login|account|client_?id){_SIGN}[A-Za-z0-9_.@+-]{{2,}}", re.I | re.A)
_PASSPHRASE = re.compile(rf"(?<![A-Za-z])(?:pass|pwd|passphrase|credentials?|private_?key){_SIGN}[^\s\"',;]{{4,}}", re.I | re.A)
_BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9])(?:[a-z][a-z0-9+.-]{{1,20}}://[^\s\"'<>]+|(?:host(?:name)?|server|endpoint){_SIGN}[A-Za-z0-9.:_-]{{3,}})", re.A)


def parts_of(text: str) -> dict[str, list[tuple[int, int]]]:
    """Where each kind of part stands, in text order."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    for match in _ASSIGNED.finditer(text):
        size = match.end(2) - match.start(2)
        if size >= 4:
            found["assign" if size >= 12 else "weak"].append(match.span())
    found["access"] = [m.span() for m in _ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        found["login"] = [m.span() for m in _LOGIN.finditer(text)]
        found["endpoint"] = [m.span() for m in _ADDRESS.finditer(text)]
        found["weak"] += [m.span() for m in _PASSPHRASE.finditer(text)]
    if found["access"] or found["login"] or found["endpoint"]:
        found["weak"] += [m.span() for m in _BARE_KEY.finditer(text) if all(re.search(c, m[0]) for c in ("[A-Z]", "[a-z]", "[0-9]"))]
    return found


class _Intervals:
    """Intervals of one role, merged where they overlap, so that starts and ends have the same order."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meet(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.ends) and self.starts[at] < end


def credentials_in(text: str | None) -> list[dict]:
    """The reported parts of a text as kind, start and end, by start and then by the order of KINDS."""
    if not text:
        return []
    found = parts_of(text)
    out = [(start, KINDS.index(kind), end) for kind in STRONG for start, end in found[kind]]
    if found["login"] or found["weak"] or found["endpoint"]:
        names, addresses = _Intervals(found["access"] + found["login"]), _Intervals(found["endpoint"])
        secrets = _Intervals(found["assign"] + found["hex"] + found["weak"])
        for kind, complete in (
            ("login", secrets.meet),
            ("weak", lambda low, high: names.meet(low, high) or addresses.meet(low, high)),
            ("endpoint", lambda low, high: names.meet(low, high) and secrets.meet(low, high)),
        ):
            out += [(start, KINDS.index(kind), end) for start, end in {*found[kind]} if complete(*_scope(text, start, end))]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(out)]


def _scope(text: str, start: int, end: int) -> tuple[int, int]:
    low, high = max(0, start - SCOPE), min(len(text), end + SCOPE)
    above, below = text.rfind("\n\n", low, start), text.find("\n\n", end, high)
    return above + 1 if above >= 0 else low, below + 1 if below >= 0 else high


def _scan(rows: dict[str, list]) -> dict[str, list]:
    return {"id": rows["id"], "credentials": [credentials_in(text) for text in rows["text"]]}


def leaked_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of `docs`: `id_col` and ``credentials``, the parts with kind, start and end.

    Offsets are in code points, the end excluded.  Null and empty texts have no
    parts.  Repeated rows are scanned one by one; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_chunks(rows, _scan, f"id {kind}, credentials array<struct<kind: string, start: int, end: int>>")
    return found.withColumnRenamed("id", id_col)


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    def listed(parts: F.Column) -> F.Column:
        return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def of_kinds(*kinds: str) -> F.Column:
        return F.filter("credentials", lambda p: p["kind"].isin(*kinds))

    return leaked_credentials(read_table(spark, root, "documents")).select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG],
        F.sha2(listed(of_kinds(*STRONG)), 256).alias("base_sha256"), listed(F.col("credentials")).alias("spans"))
