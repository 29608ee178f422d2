"""Licence scan: notice phrases and identifier tags with their licence expressions.

An Aho-Corasick automaton reads each text once, as a row of words, and finds every notice
phrase and the words of an identifier tag. What follows a tag is a licence expression such
as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``. A shunting-yard
parser puts it in postfix order, in which it is evaluated to the licences it names and to
whether permissive ones suffice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Notice phrases that are counted and placed, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that only add their label.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "public domain dedication": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Licence identifiers by family, in lower case: patterns of all that may follow the name.
#: Permissive ones ask for little more than attribution.
_VERSION = r"-\d+(\.\d+)*"
PERMISSIVE = {
    "0bsd": "", "afl": _VERSION, "apache": _VERSION, "artistic": _VERSION + "(-cl8|-perl)?", "blueoak": _VERSION,
    "bsd": r"-[1-4]-clause(-[a-z-]+)?", "bsl": _VERSION, "cc-by": _VERSION + "(-[a-z]+)?", "cc0": _VERSION, "curl": "",
    "isc": "", "mit": "(-0|-cmu|-advertising|-modern-variant|-feh|-enna|-festival|-open-group|-wu)?", "ms-pl": "",
    "ncsa": "", "ofl": _VERSION + "(-rfn|-no-rfn)?", "php": _VERSION, "postgresql": "", "psf": _VERSION,
    "python": _VERSION, "unicode-dfs": r"-\d+", "unlicense": "", "upl": _VERSION, "w3c": "(-[0-9]+)?", "wtfpl": "",
    "x11": "", "zlib": "", "zpl": _VERSION,
}
RESTRICTIVE = {
    "agpl": _VERSION + r"(-only|-or-later|\+)?", "busl": _VERSION, "cc-by-nc": "(-nd|-sa)?" + _VERSION + "(-[a-z]+)?",
    "cc-by-nd": _VERSION + "(-[a-z]+)?", "cc-by-sa": _VERSION + "(-[a-z]+)?", "cddl": _VERSION, "cecill": _VERSION,
    "cpl": _VERSION, "epl": _VERSION, "eupl": _VERSION, "gfdl": _VERSION + "(-invariants|-no-invariants)?(-only|-or-later)?",
    "gpl": _VERSION + r"(-only|-or-later|\+)?", "lgpl": _VERSION + r"(-only|-or-later|\+)?", "lppl": _VERSION,
    "mpl": _VERSION + "(-no-copyleft-exception)?", "ms-rl": "", "odbl": _VERSION, "osl": _VERSION, "qpl": _VERSION,
    "sspl": _VERSION, "licenseref": r"-[a-z0-9.-]+",
}
_PERMISSIVE, _RESTRICTIVE = (
    re.compile("|".join(f"{re.escape(name)}(?:{rest})" for name, rest in family.items()))
    for family in (PERMISSIVE, RESTRICTIVE)
)
#: How sure one finding is; findings count as independent.
SURE_TAG, SURE_NOTICE, SURE_HINT = 0.95, 0.8, 0.4

#: Bytes that are not part of a word become blanks; letters become lower case. All of a
#: character beyond ASCII belongs to a word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_PART = re.compile(r"\s*([()]|[A-Za-z0-9.+:-]+)")
_BINDS = {"or": 1, "and": 2, "with": 3}


@dataclass
class Licence:
    """The value of an expression: the licences it names, and if permissive ones suffice."""

    names: set[str] = field(default_factory=set)
    permissive: bool = False


def postfix(expression: str) -> list[str] | None:
    """Put an expression in postfix order; None if it is not one.

    Text that follows a complete expression, such as the end of a comment, is left out.
    """
    out: list[str] = []
    waiting: list[str] = []
    at, operand_next, depth = 0, True, 0
    while part := _PART.match(expression, at):
        token = part[1]
        word = token.lower()
        if operand_next and (token == ")" or word in _BINDS):
            return None
        if not operand_next and token != ")" and word not in _BINDS:
            break
        if token == ")" and not depth:
            break
        at = part.end()
        if token == "(":
            waiting.append(token)
            depth += 1
        elif token == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            out.append(word)
            operand_next = False
    return None if operand_next or depth else out + waiting[::-1]


def evaluate(expression: str) -> Licence | None:
    """The licences that an expression names; None if it is not a licence expression.

    Whole identifiers count: those of known families and ``LicenseRef-`` names. What follows
    ``with`` is an exception, which may have any name.
    """
    order = postfix(expression)
    if order is None:
        return None
    values: list[Licence] = []
    for token in order:
        if token not in _BINDS:
            values.append(Licence({token}, bool(_PERMISSIVE.fullmatch(token))))
            continue
        right, left = values.pop(), values.pop()
        if token == "with":
            exception = " ".join(sorted(right.names))
            values.append(Licence({f"{name} with {exception}" for name in left.names}, left.permissive))
        else:
            both = (left.permissive, right.permissive)
            values.append(Licence(left.names | right.names, all(both) if token == "and" else any(both)))
    known = all(_known(name.split(" with ")[0]) for name in values[0].names)
    return values[0] if known else None


def _known(identifier: str) -> bool:
    return bool(_PERMISSIVE.fullmatch(identifier) or _RESTRICTIVE.fullmatch(identifier))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for phrase in {*NOTICES, *MORE_NOTICES, TAG}:
        out.add_word(f" {phrase} ", phrase)
    out.make_automaton()
    return out


def scan(text: str) -> tuple:
    """Scan one text; the values are those of ``scan_licenses``, in order."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    row = f" {b' '.join(words).decode('latin-1')} "
    places, labels, base, tagged = [], set(), set(), False
    doubt, seen, blanks = 1.0, 0, 0
    for end, phrase in _automaton().iter(row):
        start = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
        elif phrase in NOTICES:
            # Blanks up to a phrase number its first word; starts may step back a little.
            blanks += row.count(" ", seen, start) if start >= seen else -row.count(" ", start, seen)
            seen = start
            places.append(blanks)
            base.add(NOTICES[phrase])
            doubt *= 1 - SURE_NOTICE
        else:
            labels.add(MORE_NOTICES[phrase])
            doubt *= 1 - SURE_HINT
    permissive = None
    for line in _TAG_LINE.findall(text) if tagged else []:
        if found := evaluate(line):
            labels |= found.names
            permissive = found.permissive and permissive is not False
            doubt *= 1 - SURE_TAG
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | labels)),
        1 - doubt,
        permissive,
    )


_ADDED = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
    "permissive": "boolean",
}
_ARROW = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices and tags in every whole text.

    ``docs`` needs ``text`` (null: empty). All rows and columns are kept; columns named like
    those added are replaced. Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    (how many ``NOTICES`` there are, and where the first and last one start, in words from
    0); ``base_labels`` (theirs) and ``labels`` (all, with the licences that tags name), both
    sorted and joined by commas; ``score`` (how sure it is that the text names a licence); and
    ``permissive`` (whether permissive licences satisfy every tag; null without a tag).
    """
    docs = docs.drop(*_ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column("text")]
            columns = [pa.array([f[i] for f in found], _ARROW[t]) for i, t in enumerate(_ADDED.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *_ADDED])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*columns, *(f"{n} {t}" for n, t in _ADDED.items())]))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
