"""Chat formatting by incremental rendering of a template that is treated as a black box.

A template is any function from messages to a string. It is called on the first message, the
first two, and so on; what each call adds to the string before it is that turn's span. This
finds where every turn lies, and which characters a model should learn from, for templates
whose inner workings are unknown. A template that changes what it wrote for earlier turns is
detected: its conversations are flagged and get no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLES = ("assistant",)
#: Characters for private use, which no template treats in a special way.
MARKS = ("\ue000", "\ue001")


def escape(text: str) -> str:
    """Keep control strings in a text from acting as such; ``unescape`` undoes it.

    Every ``<``, any backslashes and ``|`` get one more backslash, so ``<|`` never remains.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class MarkedTurns:
    """The default template: role and text of each turn between control strings.

    It keeps the last beginning it wrote, so that one more turn costs that turn alone.
    """

    def __init__(self) -> None:
        self._messages: list[Message] = []
        self._text = ""

    @staticmethod
    def _turn(message: Message) -> str:
        return f"{START}{escape(message['role'])}\n{escape(message['content'])}{END}\n"

    def __call__(self, messages: list[Message]) -> str:
        if not messages:
            return ""
        *earlier, last = messages
        known = len(self._messages)
        if earlier[:known] != self._messages:
            known, self._text = 0, ""
        self._text += "".join(map(self._turn, earlier[known:]))
        self._messages = earlier
        return self._text + self._turn(last)


marked_turns = MarkedTurns()


@dataclass
class Rendered:
    """A formatted conversation. ``turns`` has the span of each turn, ``texts`` that of its
    text inside; both are empty if the template rewrites history."""

    text: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewrites_history: bool


def render(messages: list[Message], template: Template = marked_turns) -> Rendered:
    """Render a conversation turn by turn and locate each turn and its text.

    A turn's text is located by rendering the turn with either of two marks instead: where
    these renderings part is where the text begins, and what follows the mark follows it.
    """
    before, turns, texts = template([]), [], []
    for n, message in enumerate(messages, 1):
        now = template(messages[:n])
        marked = [template([*messages[: n - 1], message | {"content": mark}]) for mark in MARKS]
        if not all(text.startswith(before) for text in (now, *marked)):
            return Rendered(template(messages), [], [], True)
        one, other = (text[len(before) :] for text in marked)
        head = next((i for i, (x, y) in enumerate(zip(one, other)) if x != y), None)
        turns.append((len(before), len(now)))
        # A template may leave a turn's text out altogether.
        text = (len(now), len(now)) if head is None else (len(before) + head, len(now) - len(one) + head + 1)
        texts.append(text)
        before = now
    return Rendered(before, turns, texts, False)


_SPAN = pa.struct(
    [("role", pa.string())]
    + [(n, pa.int64()) for n in ("turn_start", "turn_end", "text_start", "text_end")]
    + [("learned", pa.bool_())]
)


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Format each conversation as one string with the spans of its turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are put in order of ``turn``, ties by role and text; every row is a turn, also a
    repeated one. Null roles and texts are empty. Returns per conversation ``conv_id``,
    ``formatted``, ``rewrites_history`` and ``spans``: per turn its role, where the turn and
    its text lie in ``formatted`` (code points, end excluded), and whether the text is
    ``learned``, that is, under the loss mask. Texts in ``formatted`` are escaped as the
    template does it. ``spans`` is empty if the template rewrites history.
    """
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"),
                )
            )
        ).alias("messages")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, rewrites = [], [], []
            for row in batch.column("messages"):
                messages = [{"role": m["role"], "content": m["content"]} for m in row.as_py()]
                done = render(messages, template)
                texts.append(done.text)
                rewrites.append(done.rewrites_history)
                spans.append(
                    [
                        dict(zip(_SPAN.names, (m["role"], *turn, *text, m["role"] in LEARNED_ROLES)))
                        for m, turn, text in zip(messages, done.turns, done.texts)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(rewrites), pa.array(spans, pa.list_(_SPAN))],
                ["conv_id", "formatted", "rewrites_history", "spans"],
            )

    return grouped.mapInArrow(
        run,
        "conv_id long, formatted string, rewrites_history boolean, spans array<struct<role: string, "
        "turn_start: long, turn_end: long, text_start: long, text_end: long, learned: boolean>>",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest formatted conversations from their strings and spans alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed
    per turn), ``loss_chars`` and ``loss_sha256`` (of all learned texts, one after another),
    all on unescaped text, and ``formatted_chars``.
    """

    def plain(text):
        return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")

    def part(start, end):
        return F.substring("formatted", start + 1, end - start)

    # The role stands between the control string and the line feed before the text.
    turns = F.transform(
        "spans",
        lambda s: F.concat(
            plain(part(s["turn_start"] + len(START), s["text_start"] - 1)),
            F.lit("\n"),
            plain(part(s["text_start"], s["text_end"])),
            F.lit("\n"),
        ),
    )
    learned = F.transform(
        F.filter("spans", lambda s: s["learned"]), lambda s: plain(part(s["text_start"], s["text_end"]))
    )
    return (
        formatted.withColumn("loss", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("spans").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
