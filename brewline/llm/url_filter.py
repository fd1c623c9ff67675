"""Host and path rules matched against URLs by a bit-parallel wildcard automaton.

All rules are packed into one Shift-And automaton of as many 64-bit words as
they need. One step per byte moves every rule's states at once, for a whole
block of URLs. Host and path bytes are different symbols, so a rule's host
part can never match inside a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from brewline.llm.blocks import text_blocks

BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, below a path prefix.

    ``*`` stands for any run of characters and ``?`` for one byte (an
    ASCII character), within the host or within the path.
    """

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


class WildcardAutomaton:
    """Shift-And masks of all rules; symbols are 0-255 in the host and 256-511 in the path."""

    def __init__(self, rules: Sequence[UrlRule]):
        steps: list[set[int] | None] = []  # the symbols that enter each state; None for a start
        loops: list[set[int]] = []         # the symbols on which it stays
        self.starts, self.finals = [], []
        host, path = set(range(256)), set(range(256, 512))
        for rule in rules:
            self.starts.append(len(steps))
            steps.append(None)
            loops.append(set(host))
            for part, symbols, base in (("." + rule.host, host, 0), (rule.path, path, 256)):
                for byte in part.encode():
                    if byte == ord("*"):
                        loops[-1] = loops[-1] | symbols
                    else:
                        steps.append(set(symbols) if byte == ord("?") else {base + byte})
                        loops.append(set())
            loops[-1] = loops[-1] | path
            self.finals.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.enter = np.zeros((512, self.words), np.uint64)
        self.stay = np.zeros((512, self.words), np.uint64)
        for table, sets in ((self.enter, steps), (self.stay, loops)):
            for state, symbols in enumerate(sets):
                if symbols:
                    table[sorted(symbols), state // 64] |= np.uint64(1 << state % 64)
        self.initial = np.zeros(self.words, np.uint64)
        for state in self.starts:
            self.initial[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which rules match each row of symbols, as a boolean matrix."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.initial, (len(order), 1))
        running = len(order)
        for k in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[running - 1] <= k:
                running -= 1
            now, symbol = state[:running], symbols[starts[:running] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.enter[symbol]) | (now & self.stay[symbol])
        found = np.zeros((len(order), len(self.finals)), bool)
        for rule, final in enumerate(self.finals):
            found[order, rule] = (state[:, final // 64] >> np.uint64(final % 64)) & np.uint64(1) > 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path up to a query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per input row: ``page_id``, host, path, the rule that decides, and the verdict.

    The longest matching rule wins, the first listed among equals. Null URLs
    and those without ``://`` have an empty host and path. URLs that no rule
    matches get no rule and the verdict ``default``. Repeated rows stay, and
    other columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(str(rule)))
    names = pa.array([*map(str, ranked), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked), default], pa.string())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(ranked)
        for batch in batches:
            chosen = [np.zeros(0, np.int64)]
            host_bytes = np.array(batch.column(3), dtype=np.int64) + 1
            for row, data, offsets in text_blocks(batch.column(4), BLOCK_BYTES):
                hosts = host_bytes[row:row + len(offsets) - 1]
                in_path = np.arange(len(data)) >= np.repeat(offsets[:-1] + hosts, np.diff(offsets))
                found = automaton.matches(data + in_path * np.int64(256), offsets)
                chosen.append(np.where(found.any(axis=1), found.argmax(axis=1), len(ranked)))
            rule = pa.array(np.concatenate(chosen))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], names.take(rule), verdicts.take(rule)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return parts.select("*", F.octet_length("host").alias("host_bytes"),
                        F.concat(F.lit("."), "host", "path").alias("canonical")).mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rules' verdict on the address of every stored page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)
