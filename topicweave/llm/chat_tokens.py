"""Turn conversations into token ids with a loss mask, put together from separately encoded segments.

Roles and texts are encoded on their own, and reserved ids that no text can produce mark where a turn
starts, where its text starts and where it ends. So a text never changes how its neighbours are
encoded. Control strings inside a text get a backslash, because other tools may
read them as control tokens once the ids are written out as text; reading removes it again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicweave.llm.tables import kept_in_worker, saved, text_groups

# Marks of a turn, in order; their ids follow the vocabulary.
TURN, TEXT, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
CONTROL = (*MARKS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# No control string starts inside another, so each is found on its own.
PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, and of each escaped one."""
    return PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub("", text)


class TurnCodec:
    """Encodes turns to ids and reads them back, with a byte-level vocabulary, which loses nothing."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.first_mark = self.tokenizer.get_vocab_size()

    def encode(self, roles: list[str], texts: list[str], learned: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All turns' ids in a row, the loss mask over them, and each turn's number of ids.

        The mask covers the text of ``learned`` turns, without marks.
        """
        parts = self.tokenizer.encode_batch_fast(
            [escape(x) for pair in zip(roles, texts) for x in pair], add_special_tokens=False)
        turn, text, end = ([self.first_mark + i] for i in range(len(MARKS)))
        segments = [x for role, body in zip(parts[::2], parts[1::2]) for x in (turn, role.ids, text, body.ids, end)]
        stops = np.cumsum([len(x) for x in segments])
        bodies = np.arange(len(texts))[np.array(learned, bool)] * 5 + 3
        edges = np.zeros(stops[-1] + 1, np.int8)
        np.add.at(edges, stops[bodies - 1], 1)
        np.add.at(edges, stops[bodies], -1)
        ids = np.fromiter((i for x in segments for i in x), np.int32, stops[-1])
        return ids, np.cumsum(edges[:-1], dtype=np.int8).astype(bool), np.diff(stops[4::5], prepend=0)

    def decode(self, turns: list[np.ndarray]) -> list[tuple[str, str]]:
        """The escaped role and text of each turn."""
        pieces = []
        for ids in turns:
            turn, text, end = np.flatnonzero(ids >= self.first_mark)
            pieces += [ids[turn + 1:text].tolist(), ids[text + 1:end].tolist()]
        texts = self.tokenizer.decode_batch(pieces, skip_special_tokens=False)
        return list(zip(texts[::2], texts[1::2]))


def format_conversations(turns: DataFrame, tokenizer_path: str, learned_role: str = "assistant", conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, position, start, ids, mask``: one row per turn, saved on shared storage.

    ``position`` counts a conversation's turns from 0 in the order of ``turn`` (null first; ties by role, then
    by a hash of the text), and ``start`` its ids before the turn. Put together in this order, the rows are the
    conversation. ``mask`` is true on the ids of texts by ``learned_role``. A null role or text is
    empty, repeated rows are turns of their own, and rows without a conversation form one.

    Turns are dealt by range, so a conversation of any length spreads over many tasks. Each task counts from
    its own first turn; what earlier tasks hold of a conversation is added afterwards.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, current, position, start = kept_in_worker(TurnCodec, vocabulary.value), object(), 0, 0
        for batch in batches:
            keys, part, roles, texts = batch.columns
            roles, texts = ([x or "" for x in column.to_pylist()] for column in (roles, texts))
            for low, high in text_groups(texts):
                said_by = roles[low:high]
                ids, mask, sizes = codec.encode(said_by, texts[low:high], [r == learned_role for r in said_by])
                places = []
                for key, size in zip(keys[low:high].to_pylist(), sizes.tolist()):
                    if key != current:
                        current, position, start = key, 0, 0
                    places.append((position, start))
                    position, start = position + 1, start + size
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    keys[low:high], part[low:high], *[pa.array(x, pa.int64()) for x in zip(*places)],
                    pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(mask)),
                ], ["conv_id", "part", "position", "start", "ids", "mask"])

    order = ["conv_id", "turn", "role", "tie"]
    dealt = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.col(text).alias("text"), F.xxhash64(text).alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = saved(dealt.select("conv_id", F.spark_partition_id().alias("part"), "role", "text").mapInArrow(
        encode, "conv_id long, part int, position long, start long, ids array<int>, mask array<boolean>"), "chat-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        encoded.groupBy("conv_id", "part").agg(F.count("*").alias("turns"), F.sum(F.size("ids")).alias("ids"))
        .select(F.col("conv_id").alias("c"), F.col("part").alias("p"),
                F.sum("turns").over(earlier).alias("turns"), F.sum("ids").over(earlier).alias("more"))
        .filter("turns > 0")  # conversations that go on from one task to the next: fewer than tasks
    )
    return encoded.join(F.broadcast(carried), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left").select(
        "conv_id", (F.col("position") + F.coalesce("turns", F.lit(0))).alias("position"),
        (F.col("start") + F.coalesce("more", F.lit(0))).alias("start"), encoded["ids"], "mask")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Describe each conversation as its ids read: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the text under the
    loss mask, both without escapes. ``formatted_chars`` counts the characters of the whole conversation
    written out with its marks. Turns stream through the hashes in order, and none is kept.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(file.read())
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, open_now = kept_in_worker(TurnCodec, vocabulary.value), None

        def closed(found: list[list]) -> pa.RecordBatch:
            rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), written) for c, n, turns, chars, loss, written in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.string() if name.endswith("sha256") else pa.int64())
                 for name, x in zip(columns, zip(*rows))], columns)

        for batch in batches:
            keys, ids, masks = batch.column(0).to_pylist(), batch.column(1), batch.column(2)
            turns = [x.values.to_numpy() for x in ids]
            under = [np.flatnonzero(x.values.to_numpy(zero_copy_only=False)) for x in masks]
            learned = codec.tokenizer.decode_batch(
                [t[m].tolist() for t, m in zip(turns, under)], skip_special_tokens=False)
            done = []
            for key, (role, text), loss in zip(keys, codec.decode(turns), learned):
                if open_now is None or open_now[0] != key:
                    if open_now:
                        done.append(open_now)
                    open_now = [key, 0, sha256(), 0, sha256(), 0]
                plain = unescape(loss)
                open_now[1] += 1
                open_now[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                open_now[3] += len(plain)
                open_now[4].update(plain.encode())
                open_now[5] += len(role) + len(text) + sum(map(len, MARKS))
            if done:
                yield closed(done)
        if open_now:
            yield closed([open_now])

    ordered = formatted.select("conv_id", "ids", "mask", "position").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(read, ", ".join(f"{c} {'string' if c.endswith('sha256') else 'long'}" for c in columns))
