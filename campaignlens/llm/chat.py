"""Chat conversations as training windows under a token budget."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.words import slices

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that some chat template gives a meaning; none stays intact inside a text.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]",
)
_TAILS = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")

WINDOWS = "conv_id long, window int, text string, loss array<struct<start: long, end: long>>, repeated int, first_turn long, n_tokens long"
_KINDS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("repeated", pa.int32()),
        ("first_turn", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string; one
    that holds backslashes there already gets one more."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str]:
    """The head of a turn, which names the role, and its escaped text."""
    return START + escape(role).replace("\n", "\\n") + MIDDLE, escape(text)


@dataclass
class Turn:
    role: str
    text: str
    tokens: int
    upto: int = 0  # tokens of the conversation's turns up to this one: a prefix sum

    @property
    def before(self) -> int:
        return self.upto - self.tokens


@dataclass
class Windows:
    """Deals the turns of one conversation into windows as they arrive. It
    holds the turns of one window at most, however long the conversation is,
    and the difference of two prefix sums is the size of any span of turns."""

    conv_id: int | None
    budget: int
    history: int
    system: list[Turn] = field(default_factory=list)
    past: deque[Turn] = field(default_factory=deque)
    fresh: list[Turn] = field(default_factory=list)
    total: int = 0
    turns: int = 0
    count: int = 0

    def _tokens(self, last: Turn) -> int:
        """Of the window if ``last`` ends it."""
        first = self.past[0] if self.past else self.fresh[0] if self.fresh else last
        return sum(t.tokens for t in self.system) + last.upto - first.before

    def add(self, turn: Turn) -> Iterator[dict]:
        self.total += turn.tokens
        turn.upto = self.total
        if self.fresh and self._tokens(turn) > self.budget:
            yield self.close()
        while self.past and self._tokens(turn) > self.budget:
            self.past.popleft()  # history gives way to a turn that is new
        self.fresh.append(turn)

    def close(self) -> dict:
        text, loss, at = [], [], 0
        repeated = len(self.system) + len(self.past)
        for k, turn in enumerate((*self.system, *self.past, *self.fresh)):
            head, body = format_turn(turn.role, turn.text)
            if k >= repeated and turn.role == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text += [head, body, END]
            at += len(head) + len(body) + len(END)
        last = self.fresh[-1]
        window = {"conv_id": self.conv_id, "window": self.count, "text": "".join(text), "loss": loss, "repeated": repeated, "first_turn": self.turns, "n_tokens": self._tokens(last)}
        recent = self.past
        recent.extend(self.fresh)
        if not self.turns and self.fresh[0].role == "system":
            self.system = [recent.popleft()]
        while recent and last.upto - recent[0].before > self.history:
            recent.popleft()
        self.turns += len(self.fresh)
        self.count += 1
        self.fresh = []
        return window


def _token_counter(model_file: str) -> Callable:
    proto = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            roles, texts = batch.column("role"), batch.column("text")
            for start, end in slices(texts):
                turns = zip(*(c.slice(start, end - start).to_pylist() for c in (roles, texts)))
                ids = model.encode(["".join(format_turn(role or "", text or "")) + END for role, text in turns], num_threads=1)
                yield batch.slice(start, end - start).append_column("tokens", pa.array(map(len, ids), pa.int64()))

    return run


def format_conversations(conversations: DataFrame, model_file: str, *, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of whole turns for conversations of (conv_id, turn, role, text).

    A window holds at most ``budget`` tokens, as the SentencePiece model in
    ``model_file`` counts them with the marks around every turn: the conversation's system turn if it opens
    with one, then as much of the latest turns as fits into ``history``
    tokens, then new turns. Every turn is new in exactly one window, and the loss
    mask covers the new assistant texts alone. A turn over the budget is kept
    whole, with no history before it.

    Returns conv_id, window, text, loss (start and end characters in the text),
    repeated (leading turns that earlier windows had), first_turn (position of
    the first new turn) and n_tokens. Control strings in texts are escaped;
    ``read_windows`` undoes it. Turns follow the column turn, then role and text
    if that repeats; repeated rows are turns of their own. NULL roles and texts
    count as empty, a NULL conv_id is a conversation like others. Tokens are
    counted before rows meet by conversation, and windows are made as sorted
    turns stream by, so a very long conversation needs no more memory.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = turns.mapInArrow(_token_counter(model_file), "conv_id long, turn long, role string, text string, tokens long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))))
        windows, size = [], 0
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            state = Windows(conv_id, budget, history)
            for _, role, text, tokens in own:
                for window in state.add(Turn(role or "", text or "", tokens)):
                    windows.append(window)
                    size += len(window["text"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(windows, _KINDS)
                        windows, size = [], 0
            windows.append(state.close())
            size += len(windows[-1]["text"])
        yield pa.RecordBatch.from_pylist(windows, _KINDS)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOWS)


def parse_window(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    turns = []
    for turn in text.split(START)[1:]:
        role, _, body = turn.removesuffix(END).partition(MIDDLE)
        turns.append((unescape(role.replace("\\n", "\n")), unescape(body)))
    return turns


def read_windows(windows: DataFrame, digest: Callable[[], object]) -> DataFrame:
    """Read formatted conversations back, window by window in order, and hash
    them: conv_id, n_turns, turns_digest (role, line feed, text, line feed for
    every turn once), loss_chars, loss_digest (all text under the loss mask)
    and formatted_chars. ``digest`` makes a hash object, such as hashlib.sha256.
    """
    kinds = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_digest", pa.string()), ("loss_chars", pa.int64()), ("loss_digest", pa.string()), ("formatted_chars", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "repeated"))))
        done = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = digest(), digest(), 0, 0, 0
            for _, text, spans, repeated in own:
                chars += len(text)
                for role, body in parse_window(text)[repeated:]:
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
                for span in spans:
                    target = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(target)
                    loss.update(target.encode())
            done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds.types)], schema=kinds)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds.types)], schema=kinds)

    ordered = windows.select("conv_id", "window", "text", "loss", "repeated").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_digest string, loss_chars long, loss_digest string, formatted_chars long")
