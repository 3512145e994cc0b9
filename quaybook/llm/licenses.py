"""Detect license notices using conditional compression.

A text block that contains a template compresses better with that template as a raw zstandard dictionary.
This ranks templates cheaply but cannot distinguish version 2 from version 3, so the top-ranked templates are
then compared with the block word by word, followed by any others that could still be the best match.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from quaybook.llm.support.tasks import as_list, map_texts

EXACT = "exact"
REWORDED = "reworded"
ALTERED = "altered"

# Word stems that mark a candidate block. Every part of a template must be within _CONTEXT_WINDOW characters of one.
CUE_PATTERN = (
    r"\b(licen[cs]|copyright|rights|permission|redistribut|warrant|liab|damage|public domain"
    r"|commons|apache|[al]?gpl|mpl|cc[- ]?(by|0))"
)
_CONTEXT_WINDOW = 250

# Matching ignores case, punctuation, these stop words and spelling variants, and a trailing ".0".
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|(?:(?![vV]\d)[^\W\d_])+")
_STOP_WORDS = frozenset("a an the v version".split())
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
}

# Optional words may be omitted from a license name. Adding or removing a critical word changes the license terms.
_OPTIONAL_WORDS = frozenset("gnu license".split())
_NEGATIONS = frozenset("no non not never".split())
_CRITICAL_WORDS = _NEGATIONS | set(
    "except without commercial noncommercial nc noderivatives nd sharealike sa".split()
)
_CRITICAL_WORDS |= set("lesser affero".split())

_MIN_WORD_MATCH_RATIO = 0.7
_MAX_REWORDED_RUN = 6

_MATCH_SCHEMA = """struct<license: string, verdict: string, start: int, end: int, bytes_saved: int, matched_words: int,
    differences: array<struct<expected: string, found: string>>>"""


class LicenseMatch(NamedTuple):
    """A detected notice, with its code point offsets and word-level differences from the template."""

    license: str
    verdict: str
    start: int
    end: int
    bytes_saved: int
    matched_words: int
    differences: list[tuple[str, str]]


class _Word(NamedTuple):
    text: str
    start: int
    end: int


class _CompiledTemplate:
    """A template preprocessed for compression ranking and word-level comparison."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = [
            word.text for word in _tokenize_words(template.text, 0, len(template.text))
        ]
        self.required = {
            word.text
            for word in _tokenize_words(template.required, 0, len(template.required))
        } - _OPTIONAL_WORDS
        content = _to_padded_bytes(self.words)
        self.compressor = _build_compressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self.own_saving = max(
            1,
            len(_build_compressor().compress(content))
            - len(self.compressor.compress(content)),
        )

    def can_match(self, block_words: set[str], min_matched_words: int) -> bool:
        """Return False only if `block_words` cannot produce a match of at least `min_matched_words` words."""
        threshold = max(min_matched_words, _MIN_WORD_MATCH_RATIO * len(self.words))
        return (
            self.required <= block_words
            and sum(word in block_words for word in self.words) >= threshold
        )

    def confirm(self, block: list[_Word], bytes_saved: int) -> LicenseMatch | None:
        """Align the template and block around their longest common run of words, then classify the differences."""
        expected = self.words
        actual = [word.text for word in block]
        anchor = SequenceMatcher(
            None, expected, actual, autojunk=False
        ).find_longest_match()
        margin = 3 + len(expected) // 4
        window_start = max(0, anchor.b - anchor.a - margin)
        window = actual[window_start : anchor.b - anchor.a + len(expected) + margin]
        matches = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()[:-1]
        matched_words = [
            word
            for match in matches
            for word in expected[match.a : match.a + match.size]
        ]
        if len(matched_words) < _MIN_WORD_MATCH_RATIO * len(
            expected
        ) or not self.required <= set(matched_words):
            return None
        start = window_start + matches[0].b
        stop = window_start + matches[-1].b + matches[-1].size
        aligned_start = max(0, start - matches[0].a)
        if _NEGATIONS.intersection(actual[max(0, aligned_start - 1) : start]):
            return None

        differences = [(expected[: matches[0].a], actual[aligned_start:start])]
        for before, after in zip(matches, matches[1:]):
            differences.append(
                (
                    expected[before.a + before.size : after.a],
                    window[before.b + before.size : after.b],
                )
            )
        differences.append((expected[matches[-1].a + matches[-1].size :], []))
        differences = [(old, new) for old, new in differences if old or new]
        is_altered = any(
            _CRITICAL_WORDS & (set(old) ^ set(new))
            or max(len(old), len(new)) > _MAX_REWORDED_RUN
            for old, new in differences
        )
        verdict = ALTERED if is_altered else REWORDED if differences else EXACT
        text_diffs = [(" ".join(old), " ".join(new)) for old, new in differences]
        return LicenseMatch(
            self.license,
            verdict,
            block[start].start,
            block[stop - 1].end,
            bytes_saved,
            len(matched_words),
            text_diffs,
        )


class LicenseScanner:
    """Scans one text at a time for license notices."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, winners: int
    ) -> None:
        self._cues = re.compile(cues, re.IGNORECASE)
        if uncued_licenses := [
            template.license
            for template in templates
            if not self._cues.search(template.text)
        ]:
            raise ValueError(
                f"no cue occurs in a template of {', '.join(uncued_licenses)}"
            )
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._winners = winners
        self._plain = _build_compressor()
        self._stride = 2 * max(len(template.words) for template in self._wordings)

    def scan(self, text: str) -> tuple[int, list[LicenseMatch]]:
        """Return the number of candidate blocks and the non-overlapping matches, ordered by position."""
        num_blocks, matches = 0, []
        for start, end in self._candidate_spans(text):
            words = _tokenize_words(text, start, end)
            # Split long spans into blocks whose overlap exceeds the length of any notice.
            for block_start in range(
                0, max(1, len(words) - self._stride), self._stride
            ):
                num_blocks += 1
                matches += self._scan_block(
                    text, words[block_start : block_start + 2 * self._stride]
                )
        non_overlapping: list[LicenseMatch] = []
        for finding in sorted(matches, key=lambda finding: finding.start):
            if non_overlapping and finding.start < non_overlapping[-1].end:
                finding = max(non_overlapping.pop(), finding, key=_match_rank_key)
            non_overlapping.append(finding)
        return num_blocks, non_overlapping

    def _candidate_spans(self, text: str) -> list[list[int]]:
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if spans and cue.start() - _CONTEXT_WINDOW <= spans[-1][1]:
                spans[-1][1] = cue.end() + _CONTEXT_WINDOW
            else:
                spans.append(
                    [max(0, cue.start() - _CONTEXT_WINDOW), cue.end() + _CONTEXT_WINDOW]
                )
        return spans

    def _scan_block(self, text: str, words: list[_Word]) -> Iterator[LicenseMatch]:
        """Yield the best match in the block, then repeat on the words before and after it."""
        pending = [words]
        while pending:
            block = pending.pop()
            if not block or not self._cues.search(text, block[0].start, block[-1].end):
                continue
            if best := self._best_notice(block):
                yield best
                pending.append([word for word in block if word.end <= best.start])
                pending.append([word for word in block if word.start >= best.end])

    def _best_notice(self, block: list[_Word]) -> LicenseMatch | None:
        """Return the best match across all templates. Pruning is safe: a score never exceeds the matched word count."""
        block_words = {word.text for word in block}
        best = None
        for rank, (bytes_saved, template) in enumerate(self._rank(block)):
            if rank < self._winners or template.can_match(
                block_words, _match_rank_key(best)[0] if best else 0
            ):
                best = max(
                    filter(None, (best, template.confirm(block, bytes_saved))),
                    key=_match_rank_key,
                    default=None,
                )
        return best

    def _rank(self, block: list[_Word]) -> list[tuple[int, _CompiledTemplate]]:
        """Return (bytes saved, template) pairs, ranked by savings relative to those on the template's own text."""
        content = _to_padded_bytes([word.text for word in block])
        baseline_size = len(self._plain.compress(content))
        savings = [
            (baseline_size - len(template.compressor.compress(content)), template)
            for template in self._wordings
        ]
        return sorted(savings, key=lambda entry: -entry[0] / entry[1].own_saving)


def scan_licenses(
    documents: DataFrame,
    *,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    cues: str = CUE_PATTERN,
    winners: int = 8,
) -> DataFrame:
    """Detect license notices anywhere in each document's `text`.

    Each notice is classified as `exact`, `reworded`, or `altered` (a critical word or a whole clause differs from
    the template). Passing mentions and negated notices are ignored. Null or empty text produces no findings.

    Args:
        cues: case-insensitive regex. The text around its matches forms the candidate blocks.
        winners: number of top templates per block, ranked by compression, that are always compared word by word.
            The rest are compared if they could still be the best match, so this does not affect the result.

    Returns:
        One row per input row with `doc_id`; `licenses`, the sorted license names of exact and reworded notices;
        `n_blocks`, the candidate block count; and `findings`, with each notice's offsets, bytes saved and differences.
    """
    scanner_args = (tuple(templates), cues, winners)
    _get_scanner(*scanner_args)

    def scan_batch(texts: pa.BinaryArray) -> Iterator[list]:
        cue_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        scanner = _get_scanner(*scanner_args)
        results = [
            scanner.scan(text.decode(errors="replace")) if has_cue else (0, [])
            for text, has_cue in zip(as_list(texts), cue_mask, strict=True)
        ]
        return map(list, zip(*results))

    unaltered_findings = F.filter(
        "findings", lambda finding: finding.verdict != ALTERED
    )
    licenses = F.sort_array(F.array_distinct(unaltered_findings["license"])).alias(
        "licenses"
    )
    scanned_df = map_texts(
        documents, scan_batch, f"n_blocks int, findings array<{_MATCH_SCHEMA}>"
    )
    return scanned_df.select("doc_id", licenses, "n_blocks", "findings")


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple[LicenseTemplate, ...], cues: str, winners: int
) -> LicenseScanner:
    return LicenseScanner(templates, cues, winners)


def _tokenize_words(text: str, start: int, end: int) -> list[_Word]:
    tokens = (
        (match[0].lower().removesuffix(".0"), *match.span())
        for match in _WORD_PATTERN.finditer(text, start, end)
    )
    return [
        _Word(_CANONICAL_SPELLINGS.get(word, word), *span)
        for word, *span in tokens
        if word not in _STOP_WORDS
    ]


def _to_padded_bytes(words: list[str]) -> bytes:
    """Join and encode the words with padding, since zstandard does not look for matches at the input boundaries."""
    return f"<<<<<<<< {' '.join(words)} >>>>>>>>".encode()


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed parameters. Level presets vary with dictionary size and would skew the savings."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _match_rank_key(finding: LicenseMatch) -> tuple[int, int]:
    num_diff_words = sum(
        len(old.split()) + len(new.split()) for old, new in finding.differences
    )
    return finding.matched_words - num_diff_words, finding.bytes_saved
