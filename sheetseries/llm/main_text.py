"""Extract the main text of web pages with a recurrent network over their text blocks.

The network reads a page's blocks in order and in reverse, each as hashed names of the elements around
it and hashed words, and says of every block whether it belongs to the main text.  It is trained when a
job starts, on composed pages that are filled with words of the pages at hand.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import WordHasher, mixed, read_corpus
from .near_duplicates import WHITE_SPACE
from .page_blocks import FIRST_MAIN, FIRST_OTHER, Block, compose_page, text_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 512, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 3


@functools.lru_cache(maxsize=100_000)
def _path_places(path: tuple[str, ...]) -> np.ndarray:
    """The inputs that stand for the names on a path; the innermost two names have inputs of their own."""
    names = [*path, *(f"{k}:{n}" for k, n in enumerate(reversed(path[-2:])))]
    codes = np.array([int.from_bytes(n.encode()[:8].ljust(8), "little") ^ len(n) for n in names], np.uint64)
    return np.unique(mixed(codes) % np.uint64(PATH_SIZE)).astype(np.int64)


def block_inputs(blocks: Sequence[Block], hasher: WordHasher) -> np.ndarray:
    """One row a block: names around it, shares of hashed words, length, links, and full stops."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    texts = [b.text.encode() for b in blocks]
    for row, block in zip(rows, blocks):
        row[_path_places(block.path)] = 1
        row[-3:] = np.log1p(len(block.text)) / 5, block.linked, block.text[-1] in ".!?:…"
    page = b"\n".join(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    block = np.searchsorted(ends, hasher.spans(page)[0], "right")
    place = block * WORD_SIZE + (hasher.hashes(page) % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(place, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE:-3] = counts / np.maximum(1, counts.sum(1, keepdims=True))
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one output a block; its weights are a dict of arrays."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None) -> None:
        rng = np.random.default_rng(7)
        self.weights = weights or {
            **{f"{way}{k}": v for way in "fb" for k, v in (
                ("x", rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))), ("h", rng.normal(0, 0.15, (HIDDEN, 4 * HIDDEN))),
                ("c", np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)))},
            "out": rng.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}

    def _read(self, way: str, inputs: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block (time, page, unit); ``there`` is 0 where a shorter page has no block."""
        gates_in = inputs @ self.weights[way + "x"] + self.weights[way + "c"]
        h = c = np.zeros((inputs.shape[1], HIDDEN))
        states, trace = np.empty((*inputs.shape[:2], HIDDEN)), []
        for t in range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1):
            gates = gates_in[t] + h @ self.weights[way + "h"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = (f * c + i * g) * there[t]
            squashed = np.tanh(new)
            trace.append((t, h, c, i, f, o, g, squashed))
            h, c = o * squashed, new
            states[t] = h
        return states, trace

    def scores(self, inputs: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Positive where a block belongs to the main text."""
        both = np.concatenate([self._read(way, inputs, there)[0] for way in "fb"], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def slopes(self, inputs: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each weight."""
        read = {way: self._read(way, inputs, there) for way in "fb"}
        both = np.concatenate([read[way][0] for way in "fb"], 2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - wanted) * there[..., 0] / there.sum()
        slopes = {"out": np.einsum("tp,tpu->u", error, both), "bias": error.sum(keepdims=True).ravel()}
        for k, way in enumerate("fb"):
            to_states = error[..., None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            to_gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN))
            to_h = to_c = np.zeros((inputs.shape[1], HIDDEN))
            slopes[way + "h"] = np.zeros_like(self.weights[way + "h"])
            for t, h, c, i, f, o, g, squashed in reversed(read[way][1]):
                to_h = to_h + to_states[t]
                to_c = (to_c + to_h * o * (1 - squashed**2)) * there[t]
                to_gates[t] = np.hstack([to_c * g * i * (1 - i), to_c * c * f * (1 - f), to_h * squashed * o * (1 - o), to_c * i * (1 - g**2)])
                slopes[way + "h"] += h.T @ to_gates[t]
                to_h, to_c = to_gates[t] @ self.weights[way + "h"].T, to_c * f
            slopes[way + "x"] = np.einsum("tpi,tpg->ig", inputs, to_gates, optimize=True)
            slopes[way + "c"] = to_gates.sum((0, 1))
        return slopes


def _stack(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (block, page, input), the shorter ones filled up, and where blocks are."""
    longest = max(len(p) for p in pages)
    inputs, there = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1))
    for k, page in enumerate(pages):
        inputs[: len(page), k], there[: len(page), k] = page, 1
    return inputs, there


def train_labeller(words: Sequence[str], pages: int = 1200, rounds: int = 10, batch: int = 24) -> BlockLabeller:
    """Fit the network to composed pages with steps that adapt to each weight (Adam)."""
    rng, hasher, labeller = random.Random(5), WordHasher(WHITE_SPACE), BlockLabeller()
    made = []
    for _ in range(pages):
        blocks = text_blocks(compose_page(rng, words))
        plain = [b._replace(text=b.text.replace(FIRST_MAIN, "").replace(FIRST_OTHER, "").strip() or "-") for b in blocks]
        made.append((block_inputs(plain, hasher), np.array([FIRST_MAIN in b.text for b in blocks], float)))
    mean = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    square = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    step, steps = 0, rounds * -(-pages // batch)
    made.sort(key=lambda page: len(page[1]))  # pages of like length together
    starts = list(range(0, pages, batch))
    for _ in range(rounds):
        rng.shuffle(starts)
        for k in starts:
            inputs, there = _stack([x for x, _ in made[k : k + batch]])
            wanted = np.zeros(there.shape[:2])
            for page, (_, y) in enumerate(made[k : k + batch]):
                wanted[: len(y), page] = y
            step += 1
            for name, slope in labeller.slopes(inputs, there, wanted).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                speed = 0.01 * (1 - step / (steps + 1))
                labeller.weights[name] -= speed * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return labeller


def main_texts(labeller: BlockLabeller, pages: Sequence[str | None], hasher: WordHasher) -> list[str]:
    """Each page's main blocks, one a line."""
    blocks = [text_blocks(p or "") for p in pages]
    texts = [""] * len(pages)
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    while order:  # pages of like length together, fewer of long ones
        some = order[-max(1, min(64, 20_000 // len(blocks[order[-1]]))) :]
        del order[-len(some) :]
        found = labeller.scores(*_stack([block_inputs(blocks[k], hasher) for k in some])) > 0
        for column, k in enumerate(some):
            texts[k] = "\n".join(b.text for b, main in zip(blocks[k], found[:, column]) if main)
    return texts


def main_text(labeller: BlockLabeller) -> Column:
    """The main text of the column ``html``."""
    weights = {k: v.astype(np.float32) for k, v in labeller.weights.items()}

    def extract(pages: pa.Array) -> pa.Array:
        own, hasher = BlockLabeller(weights), WordHasher(WHITE_SPACE)
        parts = [main_texts(own, pages.slice(k, 512).to_pylist(), hasher) for k in range(0, len(pages), 512)]
        return pa.array([t for part in parts for t in part], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()("html")


def extract_main_text(pages: DataFrame, sample: int = 200) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    The text has the article's blocks in page order, one a line, with references decoded and white space as
    single spaces; it is empty for null and empty pages and those without main text.  Repeated rows
    are read each on its own; other columns are ignored.  The words for training come from ``sample`` pages.
    """
    spoken = pages.select("html").filter("html is not null").limit(sample).collect()
    words = sorted({w for row in spoken for b in text_blocks(row.html) for w in b.text.split()}) or ["text"]
    text = main_text(train_labeller(words))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_corpus(prepare(spark), root, "pages"))
