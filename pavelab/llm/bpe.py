"""Byte-pair encoding and decoding with a compiled automaton.

The automaton reads token labels and accepts exactly the token sequences that
the merges produce. It starts as one state with a loop for every byte; each
merge ``u v -> w``, in order, then adds a gadget: the state behind ``u`` is split
so that ``v`` can no longer follow, and ``w`` leads from wherever ``u`` could stand
to the state behind ``v``. Every word has one accepted path, so encoding walks
the word once, following the vocabulary's byte trie from each position and
keeping the token that the automaton lets follow. Decoding emits the labels.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.words import SPACE, slices

#: how byte-level BPE splits a text into words before merging
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: coarser runs that end where some word ends
RUNS = regex.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class MergeAutomaton:
    """States, arc classes and the arcs between them, as bits.

    A token leads to ``state[token]``; an arc for it leaves state ``s`` if bit
    ``group[token]`` of ``arcs[s]`` is set. State 0 is where words begin.
    """

    def __init__(self, base: list[int], merges: list[tuple[int, int, int]], n_tokens: int):
        self.state = np.full(n_tokens, -1, np.int32)
        self.group = np.full(n_tokens, -1, np.int32)
        self.state[base] = self.group[base] = 0
        arcs = np.zeros((1024, 1024), bool)  # [group, state]
        arcs[0, 0] = True
        states, groups = 1, 1
        state_users = {0: len(base) + 1}  # words begin in state 0, so it is never changed
        group_users = {0: len(base)}
        for u, v, w in merges:
            if self.state[w] >= 0:
                raise ValueError(f"two merges make token {w}")
            behind_u, behind_v = int(self.state[u]), int(self.state[v])
            if not arcs[self.group[v], behind_u]:
                continue  # an earlier merge always takes one of the two
            if group_users[old := int(self.group[v])] > 1:
                if groups == len(arcs):
                    arcs = np.concatenate([arcs, np.zeros_like(arcs)])
                arcs[groups] = arcs[old]
                group_users[old] -= 1
                group_users[groups] = 1
                self.group[v] = groups
                groups += 1
            if state_users[behind_u] > 1 or u == v:  # after "uu" another u can still follow
                if states == arcs.shape[1]:
                    arcs = np.concatenate([arcs, np.zeros_like(arcs)], axis=1)
                arcs[:groups, states] = arcs[:groups, behind_u]
                state_users[behind_u] -= 1
                state_users[states] = 1
                self.state[u] = states
                states += 1
            arcs[self.group[v], self.state[u]] = False
            self.state[w], self.group[w] = behind_v, self.group[u]
            state_users[behind_v] = state_users.get(behind_v, 0) + 1
            group_users[int(self.group[u])] += 1
        self.arcs = np.packbits(arcs[:groups, :states].T, axis=1, bitorder="little")

    def follows(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        group = self.group[tokens]
        return (self.arcs[states, group >> 3] >> (group & 7) & 1).astype(bool)


class BytePairCoder:
    """Encodes and decodes texts by table lookups.

    Words of up to ``short`` bytes are encoded many at a time, longer ones one by
    one. ``most`` distinct runs of text are remembered.
    """

    def __init__(self, path: str, short: int = 48, most: int = 400_000):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, letters = content["model"]["vocab"], byte_letters()
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.labels = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in vocabulary.items():
            self.labels[number] = bytes(letters[c] for c in token) if token not in self.special else b""
        for token, number in self.special.items():
            self.labels[number] = token.encode()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        merges = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs]
        self.automaton = MergeAutomaton([vocabulary[c] for c in letters], merges, len(self.labels))
        self.short, self.most = short, most
        self.known: dict[str, bytes] = {}
        self.build_trie()

    def build_trie(self) -> None:
        """``next[row[node], byte]`` is a node's child, ``token[node]`` the token that ends there; 0 is no node."""
        children: dict[tuple[int, int], int] = {}
        token, parents = [-1, -1], {1}
        for number in np.flatnonzero(self.automaton.state >= 0).tolist():
            node = 1
            for byte in self.labels[number]:
                parents.add(node)
                if (child := children.get((node, byte))) is None:
                    child = children[node, byte] = len(token)
                    token.append(-1)
                node = child
            token[node] = number
        rows = {node: row for row, node in enumerate(sorted(parents), 1)}
        self.token = np.array(token, np.int32)
        self.row = np.zeros(len(token), np.int32)
        self.row[list(rows)] = list(rows.values())
        self.next = np.zeros((len(rows) + 1, 256), np.int32)
        for (node, byte), child in children.items():
            self.next[rows[node], byte] = child

    def encode_short(self, words: np.ndarray) -> np.ndarray:
        """Tokens of equally long words (one per row), each at the byte where it ends, -1 elsewhere."""
        n, length = words.shape
        behind = np.zeros((n, length + 1), np.int32)  # state after the bytes so far
        last = np.full((n, length + 1), -1, np.int32)  # token that ends there
        begin = np.zeros((n, length + 1), np.int32)
        for start in range(length):
            live = np.arange(n)
            node = np.ones(n, np.int32)
            for end in range(start + 1, length + 1):
                node = self.next[self.row[node], words[live, end - 1]]
                if not (going := node > 0).all():
                    live, node = live[going], node[going]
                if not len(live):
                    break
                token = self.token[node]
                found = np.flatnonzero(token >= 0)
                found = found[self.automaton.follows(behind[live[found], start], token[found])]
                at = live[found]
                last[at, end] = token[found]
                behind[at, end] = self.automaton.state[token[found]]
                begin[at, end] = start
        ends = np.zeros((n, length + 1), bool)
        at, rows = np.full(n, length), np.arange(n)
        while len(rows):
            ends[rows, at] = True
            at = begin[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        return np.where(ends, last, -1)[:, 1:]

    def encode_long(self, word: bytes) -> list[int]:
        """The same walk for one word."""
        follows, state, group = self.automaton.arcs, self.automaton.state, self.automaton.group
        behind, last, begin = [0] * (len(word) + 1), [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for start in range(len(word)):
            node, arcs = 1, follows[behind[start]]
            for end in range(start + 1, len(word) + 1):
                if not (node := int(self.next[self.row[node], word[end - 1]])):
                    break
                token = int(self.token[node])
                if token >= 0 and arcs[(g := int(group[token])) >> 3] >> (g & 7) & 1:
                    last[end], behind[end], begin[end] = token, int(state[token]), start
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at])
            at = begin[at]
        return tokens[::-1]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        out = {w: np.array(self.encode_long(w), "<u4").tobytes() for w in words if len(w) > self.short}
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes[sizes <= self.short]).tolist():
            own = [words[n] for n in np.flatnonzero(sizes == size)]
            tokens = self.encode_short(np.frombuffer(b"".join(own), np.uint8).reshape(-1, size))
            used = tokens >= 0
            ends = (4 * np.cumsum(used.sum(axis=1))).tolist()
            ids = tokens[used].astype("<u4").tobytes()
            out.update(zip(own, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=False))
        return out

    def runs(self, text: str) -> list[str]:
        """Runs of a text that are encoded on their own; a special token's string is one."""
        if not any(token in text for token in self.special):
            return RUNS.findall(text)
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        parts = regex.split(f"({names})", text)
        return [run for part in parts for run in ([part] if part in self.special else RUNS.findall(part))]

    def learn(self, runs: list[str]) -> None:
        split = [[] if run in self.special else [word.encode() for word in WORDS.findall(run)] for run in runs]
        codes = self.encode_words(list(set().union(*split)))
        for run, words in zip(runs, split, strict=True):
            self.known[run] = b"".join(map(codes.__getitem__, words))
        for token, number in self.special.items():
            self.known[token] = np.array([number], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        runs = [self.runs(text) for text in texts]
        new = list(set().union(*runs).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known = {}
            new = list(set().union(*runs))
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, own)) for own in runs]

    def decode(self, ids: bytes) -> str:
        """The text of the ids' labels; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ids and the text that they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty and has no ids. ``ids`` are little-endian unsigned 32-bit
    integers. The vocabulary is compiled once; its size bounds what is broadcast.
    """
    coder = docs.sparkSession.sparkContext.broadcast(BytePairCoder(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = coder.value.encode([text or "" for text in part.column("text").to_pylist()])
                decoded = pa.array(map(coder.value.decode, ids), pa.string())
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary()), decoded],
                                      names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string"
    )


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
