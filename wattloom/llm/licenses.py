"""License detection using dictionary compression and word-level diffs.

Text that contains a license notice compresses better when that license's template is used as the
compression dictionary. Each candidate passage is compressed with its template as a Zstandard raw
dictionary, and the bytes saved break ties between templates with the same match score. Compression
savings are never used to reject a template, because the overhead of the surrounding text can exceed
the savings on a short notice. They also cannot detect that a single word such as "not" or "NC"
changes the meaning. Every template with enough word overlap is therefore verified with a word-level
diff. The scan needs no shuffle, and only texts containing a cue keyword are sent to Python.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, make_valid_utf8, sort_array, when

from wattloom.llm.batches import batched_udf
from wattloom.llm.license_notices import CUES, DECISIVE_WORDS, NEGATIONS, NOTICES

EXACT = "exact"
VARIANT = "variant"
ALTERED = "altered"

_FINDINGS_SCHEMA = (
    "array<struct<license string, verdict string, start long, end long, saved_bytes int, "
    "similarity double, missing_words array<string>, added_words array<string>>>"
)
_TERM_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_COMPRESSION_LEVEL = 9
_BLOCK_CHARACTERS = 4_096
_MIN_SIMILARITY = 0.7


class Finding(NamedTuple):
    """A license notice at ``text[start:end]`` and its word-level diff against the template."""

    license: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def _normalize_term(term: str) -> str:
    lower = term.lower()
    return _CANONICAL_SPELLINGS.get(lower, lower).removesuffix(".0")


def _in_same_sentence(earlier: re.Match, later: re.Match) -> bool:
    return not _SENTENCE_END_PATTERN.search(
        earlier.string, earlier.end(), later.start()
    )


def _encode_words(words: list[str]) -> bytes:
    return " ".join(["", *words, ""]).encode()


class _Template:
    """A license notice template and a compressor that uses it as a dictionary."""

    def __init__(self, name: str, notice_text: str, baseline: zstandard.ZstdCompressor):
        self.name = name
        self.words = [
            _normalize_term(term) for term in _TERM_PATTERN.findall(notice_text)
        ]
        content = _encode_words(self.words)
        zdict = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        self._plain = baseline
        self._primed = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zdict)
        self._matcher = SequenceMatcher(None, b=self.words, autojunk=False)

    def saving(self, words: list[str]) -> int:
        """Return the bytes saved by compressing ``words`` with the template dictionary."""
        content = _encode_words(words)
        return len(self._plain.compress(content)) - len(self._primed.compress(content))

    def greatest_similarity(self, vocabulary: set[str]) -> float:
        """Return an upper bound on the similarity of any passage drawn from ``vocabulary``."""
        return sum(word in vocabulary for word in self.words) / len(self.words)

    def alignments(self, words: list[str]) -> Iterator[list[tuple[int, int]]]:
        """Yield the aligned (word index, template index) pairs for each approximate match."""
        unmatched = list(words)
        margin = 3 + len(self.words) // 4
        while True:
            self._matcher.set_seq1(tuple(unmatched))
            anchor = self._matcher.find_longest_match()
            if anchor.size < min(2, len(self.words)):
                return
            origin = anchor.a - anchor.b
            window_start = max(0, origin - margin)
            self._matcher.set_seq1(
                unmatched[window_start : origin + len(self.words) + margin]
            )
            pairs = [
                (window_start + window_pos + offset, template_pos + offset)
                for window_pos, template_pos, size in self._matcher.get_matching_blocks()
                for offset in range(size)
            ]
            yield pairs
            for position, _ in pairs:
                unmatched[position] = ""

    def confirm(self, terms: list[re.Match], words: list[str]) -> Iterator[Finding]:
        """Yield a classified finding for each alignment that meets the similarity threshold."""
        for pairs in self.alignments(words):
            first, last = pairs[0][0], pairs[-1][0]
            similarity = len(pairs) / max(len(self.words), last - first + 1)
            if similarity < _MIN_SIMILARITY:
                continue
            block_indices, template_indices = map(set, zip(*pairs))
            added = [
                words[i]
                for i in range(max(0, first - pairs[0][1] - 1), first)
                if words[i] in NEGATIONS and _in_same_sentence(terms[i], terms[first])
            ]
            added += [words[i] for i in range(first, last) if i not in block_indices]
            missing = [
                word for i, word in enumerate(self.words) if i not in template_indices
            ]
            if DECISIVE_WORDS.intersection(added + missing) or any(
                w[0].isdigit() for w in missing
            ):
                verdict = ALTERED
            else:
                verdict = VARIANT if added or missing else EXACT
            span = terms[first].start(), terms[last].end()
            saved_bytes = self.saving(words[first : last + 1])
            yield Finding(
                self.name, verdict, *span, saved_bytes, similarity, missing, added
            )


class NoticeScanner:
    """Finds license notices in individual texts."""

    def __init__(
        self, notices: Sequence[tuple[str, str]] = NOTICES, cues: Sequence[str] = CUES
    ):
        baseline = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._cue = re.compile(_build_cue_pattern(cues))
        if without_cue := [
            name for name, text in notices if not self._cue.search(text)
        ]:
            raise ValueError(
                f"These notices hold no cue and would never be found: {without_cue}"
            )
        self._templates = [_Template(name, text, baseline) for name, text in notices]
        # Add 50% to allow for indentation and comment markers.
        self._reach = max((len(text) for _, text in notices), default=0) * 3 // 2

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield bounded-length spans such that each cue's full context window lies within one."""
        start = end = None
        for cue in self._cue.finditer(text):
            window_start = max(0, cue.start() - self._reach)
            if end is not None and (
                window_start > end or window_start - start > _BLOCK_CHARACTERS
            ):
                yield start, end
                start = None
            start = window_start if start is None else start
            end = cue.end() + self._reach
        if end is not None:
            yield start, end

    def _contenders(self, vocabulary: set[str]) -> list[_Template]:
        """Return the templates that could meet the similarity threshold given ``vocabulary``."""
        return [
            t
            for t in self._templates
            if t.greatest_similarity(vocabulary) >= _MIN_SIMILARITY
        ]

    def scan(self, text: str) -> list[Finding]:
        """Return the license notices in ``text``, ordered by start offset.

        Overlaps are resolved in favor of findings that are not altered, then by highest word match
        score, then by most bytes saved, then by template order.
        """
        candidates = []
        for start, end in self._blocks(text):
            terms = list(_TERM_PATTERN.finditer(text, start, end))
            words = [_normalize_term(term[0]) for term in terms]
            for template in self._contenders(set(words)):
                for finding in template.confirm(terms, words):
                    match_score = len(template.words) - 2 * len(finding.missing_words)
                    rank = (
                        finding.verdict == ALTERED,
                        -match_score,
                        -finding.saved_bytes,
                    )
                    candidates.append((rank, finding))
        findings, covered = [], bytearray(len(text))
        for _, finding in sorted(candidates, key=lambda candidate: candidate[0]):
            if not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)


def _build_cue_pattern(cues: Sequence[str]) -> str:
    """Build a cue regex that works in both Java and Python. Multi-word cues may span lines."""
    return "(?i)" + "|".join(r"\W+".join(map(re.escape, cue.split())) for cue in cues)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    cues: Sequence[str] = CUES,
) -> DataFrame:
    """Return ``doc_id``, ``has_license``, ``licenses`` and ``findings`` for each input row.

    A finding is ``exact`` if it matches the template ignoring case and punctuation, ``variant`` if
    the differences are harmless, and ``altered`` if a negation, name or version differs.
    ``licenses`` holds the sorted, distinct licenses of the findings that are not altered.

    Null and empty texts have no findings, and long texts are not truncated. Null and duplicate IDs
    are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        scanner = NoticeScanner(notices, cues)
        return [scanner.scan(text) if text else [] for text in texts.to_pylist()]

    candidate_text = when(
        col("text").rlike(_build_cue_pattern(cues)), make_valid_utf8("text")
    )
    findings_df = docs.select(
        "doc_id",
        batched_udf(scan_batch, _FINDINGS_SCHEMA)(candidate_text).alias("findings"),
    )
    confirmed = F.filter("findings", lambda finding: finding.verdict != ALTERED)
    return findings_df.select(
        "doc_id",
        (F.size(confirmed) > 0).alias("has_license"),
        sort_array(array_distinct(confirmed.license)).alias("licenses"),
        "findings",
    )
