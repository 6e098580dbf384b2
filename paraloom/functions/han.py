"""Word segmentation for normalized text. Han runs are split using a lexicon; any other alphanumeric run is one word."""

import re
from collections.abc import Callable, Iterable
from itertools import groupby
from typing import NamedTuple

HAN = "[\u4e00-\u9fff]"
_RUNS = re.compile(f"({HAN}+)|([^\\W_\u4e00-\u9fff]+)")
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")

# Numerals, and the common measure words and units that merge with a preceding numeral.
_NUMERAL = re.compile("[0-9〇零一二两三四五六七八九十百千万亿几半]+")
_MEASURE_WORDS = frozenset(
    """个 位 名 只 条 张 本 件 台 辆 家 种 次 遍 份 块 片 双 套 篇 页 层 座 杯 瓶 盒 倍 岁 年 月 日 天 周 时 点 分 秒
    元 角 斤 克 吨 米 里 升 度 小时 分钟 公斤 公里 厘米""".split()
)
# Segmentation cost of an out-of-vocabulary character: the negative log of a very small probability.
UNKNOWN_COST = 30.0


class Lexicon(NamedTuple):
    """Entry costs, entry lengths (longest first) indexed by two-character prefix, and stop words."""

    costs: dict[str, float]
    lengths: dict[str, list[int]]
    stop_words: set[str]

    @classmethod
    def of(cls, entries: Iterable[tuple[str, float | None, bool]]) -> "Lexicon":
        """Build a lexicon from ``(word, cost, is_stop_word)`` tuples. A word without a cost is only a stop word."""
        costs, lengths, stop_words = {}, {}, set()
        for word, cost, is_stop_word in entries:
            if is_stop_word:
                stop_words.add(word)
            if cost is not None:
                costs[word] = cost
                if len(word) > 1:
                    lengths.setdefault(word[:2], set()).add(len(word))
        return cls(
            costs,
            {prefix: sorted(sizes, reverse=True) for prefix, sizes in lengths.items()},
            stop_words,
        )

    def entries_at(self, run: str, start: int) -> list[str]:
        """Return the entries of two or more characters that match at ``start``, longest first."""
        return [
            word
            for length in self.lengths.get(run[start : start + 2], ())
            if len(word := run[start : start + length]) == length and word in self.costs
        ]


SegmentFunction = Callable[[str, Lexicon], list[str]]


def _segment_max_match(run: str, lexicon: Lexicon) -> list[str]:
    costs, lengths, _ = lexicon
    words, start = [], 0
    while start < len(run):
        for length in lengths.get(run[start : start + 2], ()):
            word = run[start : start + length]
            if word in costs:
                break
        else:
            word = run[start]
        words.append(word)
        start += len(word)
    return words


def _segment_all_matches(run: str, lexicon: Lexicon) -> list[str]:
    words, covered_end = [], 0
    for start, character in enumerate(run):
        if matches := lexicon.entries_at(run, start):
            words += matches
            covered_end = max(covered_end, start + len(matches[0]))
        if start >= covered_end or character in lexicon.costs:
            words.append(character)
    return words


def _segment_min_cost(run: str, lexicon: Lexicon) -> list[str]:
    (costs, lengths, _), size = lexicon, len(run)
    suffix_cost = [0.0] * (size + 1)
    first_word = list(run)
    min_cost = 0.0
    for start in range(size - 1, -1, -1):
        min_cost += costs.get(first_word[start], UNKNOWN_COST)
        for length in lengths.get(run[start : start + 2], ()):
            end = start + length
            if (
                end <= size
                and (word := run[start:end]) in costs
                and (cost := costs[word] + suffix_cost[end]) < min_cost
            ):
                min_cost, first_word[start] = cost, word
        suffix_cost[start] = min_cost
    words, start = [], 0
    while start < size:
        words.append(word := first_word[start])
        start += len(word)
    return words


def _segment_resolving_overlaps(run: str, lexicon: Lexicon) -> list[str]:
    """Segment by longest match, switching to minimum-cost segmentation for spans where entries partially overlap."""
    words, start = [], 0
    while start < len(run):
        longest = [*lexicon.entries_at(run, start), run[start]][0]
        position, end = start + 1, start + len(longest)
        while position < end:
            end = max(
                [
                    end,
                    *(
                        position + len(word)
                        for word in lexicon.entries_at(run, position)
                    ),
                ]
            )
            position += 1
        words += (
            [longest]
            if end == start + len(longest)
            else _segment_min_cost(run[start:end], lexicon)
        )
        start = end
    return words


def _read(text: str, lexicon: Lexicon, segment_run: SegmentFunction) -> list[str]:
    words = []
    for han, non_han in _RUNS.findall(text):
        words += segment_run(han, lexicon) if han else (non_han,)
    return words


def segment_smart(text: str, lexicon: Lexicon) -> list[str]:
    """Segment by forward maximum matching, falling back to single characters."""
    return _read(text, lexicon, _segment_max_match)


def fine_words(text: str, lexicon: Lexicon) -> list[str]:
    """Return all lexicon matches, including overlapping ones, and each character that no match covers."""
    return _read(text, lexicon, _segment_all_matches)


def segment_most_likely(text: str, lexicon: Lexicon) -> list[str]:
    """Return the non-overlapping segmentation with the lowest total cost."""
    return _read(text, lexicon, _segment_min_cost)


def disambiguated_words(text: str, lexicon: Lexicon) -> list[str]:
    """Like ``segment_smart``, but resolve overlaps by cost and merge numerals with a directly following measure word."""
    words = []
    for span in _ALPHANUMERIC_RUN.findall(text):
        after_numeral = False
        for word in _read(span, lexicon, _segment_resolving_overlaps):
            is_numeral = _NUMERAL.fullmatch(word) is not None
            if after_numeral and (is_numeral or word in _MEASURE_WORDS):
                words[-1] += word
            else:
                words.append(word)
            after_numeral = is_numeral
    return words


def find_distinct_entries(text: str, lexicon: Lexicon) -> list[str]:
    """Return the distinct lexicon entries of two or more characters that occur in the text."""
    runs = (han for han, _ in _RUNS.findall(text))
    return sorted(
        {
            word
            for run in runs
            for start in range(len(run))
            for word in lexicon.entries_at(run, start)
        }
    )


def find_unknown_spans(text: str, lexicon: Lexicon) -> list[str]:
    """Return out-of-vocabulary spans of two or more Han characters.

    These consist of characters that ``segment_smart`` emits individually and that are neither entries nor stop words.
    """

    def is_unknown(word: str) -> bool:
        return word not in lexicon.costs and word not in lexicon.stop_words

    groups = (
        group
        for han, _ in _RUNS.findall(text)
        for group in groupby(_segment_max_match(han, lexicon), is_unknown)
    )
    return [
        span for unknown, words in groups if unknown and len(span := "".join(words)) > 1
    ]


SEGMENTER_BY_GRANULARITY = {
    "smart": segment_smart,
    "fine": fine_words,
    "disambiguated": disambiguated_words,
}
