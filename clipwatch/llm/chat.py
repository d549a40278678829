"""Formatting of conversations for training, with each turn located by rendering alone.

A template is any function from turns to text.  The formatter renders longer and longer prefixes of a
conversation and compares each output with the one before: what is new is the turn's span.  A template
whose output changes before that point rewrites history, which is reported with the turn.

Rendering all prefixes takes time with the square of a conversation's length.  A template marked with
:func:`turnwise` formats each turn by itself, so each turn is rendered with the one before it only; that also
shows whether the mark is right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

PIECES = "conv_id long, position long, role string, piece string, start long, loss_start int, loss_end int, rewritten long"
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Keep ``<|`` out of texts: one more backslash goes between ``<`` and ``|``, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turnwise(template: Template) -> Template:
    """Declare that ``template`` writes each turn alike whatever turns are around it, and nothing else."""
    template.turnwise = True
    return template


@turnwise
def tagged(turns: Sequence[Turn]) -> str:
    """The default template: each turn between marks that cannot occur in its escaped role and text."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_tagged(formatted: str) -> list[Turn]:
    """The turns that :func:`tagged` has written."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _common(a: str, b: str) -> int:
    """Length of the common start of two texts, by comparing halves of what is left."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _frame(template: Template, before: list[Turn], role: str) -> tuple[int, int]:
    """Characters that the template puts before (the whole output up to it) and after a turn's text.

    Two texts that differ in their only letter show where the text begins and ends.
    """
    one, other = (template([*before, (role, letter)]) for letter in "ab")
    return _common(one, other), _common(one[::-1], other[::-1])


class TurnLocator:
    """Renders one conversation turn by turn, each with all turns before it, or the last if the template is turnwise."""

    def __init__(self, template: Template, loss_roles: Sequence[str]):
        self.template, self.loss_roles = template, loss_roles
        self.turns: list[Turn] = []
        self.turnwise = getattr(template, "turnwise", False)
        # The latest rendering, and where it starts in the formatted conversation.
        self.output, self.offset = "", 0

    def add(self, role: str, text: str) -> tuple:
        """Piece of the new turn, its start in the formatted conversation, the loss span inside the
        piece (both 0 if the turn is not learned), and the characters of earlier output it changes.

        For a turnwise template, the characters that it would write otherwise for the turn alone count too."""
        output = self.template([*self.turns, (role, text)])
        same = _common(self.output, output)
        start, piece = self.offset + same, output[same:]
        rewritten = len(self.output) - same
        loss = (0, 0)
        if role in self.loss_roles:
            head, tail = _frame(self.template, self.turns, role)
            loss = (max(0, head - same), len(output) - tail - same)
        if self.turnwise:
            alone = self.template([(role, text)])
            rewritten += max(len(alone), len(piece)) - _common(alone, piece)
            self.turns, self.output, self.offset = [(role, text)], alone, start
        else:
            self.turns.append((role, text))
            self.output = output
        return piece, start, *loss, rewritten


def format_conversations(
    conversations: DataFrame, template: Template = tagged, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format every conversation; one row per turn.

    Takes ``conv_id``, ``turn``, ``role``, ``text``.  Returns ``conv_id``, ``position`` from 0,
    ``role``, ``piece`` (what the turn adds to the formatted text), ``start`` (its place there, in
    code points), ``loss_start`` and ``loss_end`` (the text to learn, inside the piece) and
    ``rewritten``: above 0, the template changed that many characters before ``start`` + ``rewritten``,
    and the conversation's pieces do not join to its formatted text.

    Turns are in the order of ``turn``, null first, ties by role and text; repeated rows are turns of
    their own.  Null roles and texts are empty; rows without a
    ``conv_id`` belong to no conversation and are left out.  A template sees all turns up to the new one;
    with one marked :func:`turnwise`, as the default is, a conversation of any length takes time in
    proportion to its turns and little memory.  The rows of a conversation stay together and in order
    within a partition.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, locator = None, 0, None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if locator is None or conv_id != current:
                    current, position, locator = conv_id, 0, TurnLocator(template, loss_roles)
                rows.append((conv_id, position, role, *locator.add(role, text)))
                position += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    plain = conversations.select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ).where("conv_id is not null")
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(render, PIECES)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from what :func:`format_conversations` returned
    for the default template, in its order.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` (all text to learn, unescaped, nothing between),
    ``formatted_chars`` and ``rewritten_turns``.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewritten_turns"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None

        def done() -> tuple:
            conv_id, turns, all_text, loss_chars, loss, formatted, rewritten = current
            return (conv_id, turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), formatted, rewritten)

        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if current is None or row.conv_id != current[0]:
                    if current:
                        rows.append(done())
                    current = [row.conv_id, 0, sha256(), 0, sha256(), 0, 0]
                for role, text in read_tagged(row.piece):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(row.piece[row.loss_start : row.loss_end])
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] = row.start + len(row.piece)
                current[6] += row.rewritten > 0
            yield pd.DataFrame(rows, columns=columns)
        if current:
            yield pd.DataFrame([done()], columns=columns)

    kinds = ["long", "long", "string", "long", "string", "long", "long"]
    return pieces.mapInPandas(digest, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds, strict=True)))
