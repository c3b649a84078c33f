"""Licence detection by sentence matching, based on German, Manabe and Inoue (2010).

Text is split into normalised sentences, each is mapped to the identifier of a known licence
sentence, and the identifier sequence is matched against ordered rules. Only whole sentences match,
which avoids false positives on text that merely mentions a licence or says it does not apply.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.columns import with_struct_fields
from reelrank.llm.license_rules import (
    CATEGORIES,
    CATEGORY_PATTERNS,
    LICENSE_CUE_PATTERN,
    NEGATION_AND_HEDGE_WORDS,
    FALLBACK_RULE,
    SPDX_NAME_PARTS,
    CONTINUATION_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_VARIANTS,
    LicenseRule,
)
from reelrank.llm.words import apply_text_kernel

# Maximum unrecognised lines or sentences (e.g. a copyright holder) between two sentences of a rule.
MAX_GAP = 3

_SENTENCE_END = re.compile(r"\n[^\w\n]*\n|[.!?;:][^\w\s]{0,8}(?:\s|$)")
_CAPITALISED = re.compile(r"\W*[A-Z][a-z]")
_DOUBT = re.compile(rf"\b(?:{NEGATION_AND_HEDGE_WORDS})\b")
_OPEN_ENDING = re.compile(CONTINUATION_WORDS)
_TOKEN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+|(?<=\d)\+")
_LIST_MARKER = re.compile(r"^[^\w\n]{0,16}(?:\d|[a-d])[.)][ \t]+(?=[a-z])", re.M | re.I)
_SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", re.IGNORECASE)
_SPDX_NAME = re.compile(
    r"(?:^|\b(?:AND|OR)\s)[\s(]*(\w(?:[\w.-]*\w)?\+?)", re.IGNORECASE
)
_PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCE_PATTERNS.items()}

_RESULT_TYPE = pa.struct(
    {
        "licenses": pa.list_(pa.string()),
        "license_category": pa.string(),
        "license_sentences": pa.list_(pa.string()),
        "license_expression": pa.string(),
    }
)


class SentenceMatch(NamedTuple):
    """A known sentence spanning clauses `first` to `last`, with its captured groups in `parts`."""

    name: str
    first: int
    last: int
    parts: dict[str, str]


def _normalise_clause(clause: str) -> str:
    tokens = (
        SPELLING_VARIANTS.get(token, token)
        for token in _TOKEN.findall(clause.casefold())
    )
    return " ".join(token.removesuffix(".0") for token in tokens)


def _split_clauses(text: str) -> Iterator[tuple[str, bool]]:
    """Split at line and sentence ends, yielding (normalised clause, whether it can start a sentence).

    A line is a continuation if the sentence so far contains a negation or hedge, or if the previous
    line ends in a continuation word. For a line that starts in sentence case, both must hold.
    """
    for sentence in _SENTENCE_END.split(_LIST_MARKER.sub("", text)):
        has_negation = is_unfinished = False
        for line in sentence.splitlines():
            if clause := _normalise_clause(line):
                is_continuation = (all if _CAPITALISED.match(line) else any)(
                    [has_negation, is_unfinished]
                )
                yield clause, not is_continuation
                has_negation = has_negation or bool(_DOUBT.search(clause))
                is_unfinished = bool(_OPEN_ENDING.fullmatch(clause.rpartition(" ")[2]))


def find_license_sentences(text: str) -> Iterator[SentenceMatch]:
    """Yield the licence sentences found in `text`, in order.

    A line break may either end a sentence or just wrap it, so a match can span any number of
    clauses but must start and end on clause boundaries.
    """
    clauses = list(_split_clauses(text))
    normalised_text = " ".join(clause for clause, _ in clauses)
    end_offsets = [
        end - 1 for end in accumulate(len(clause) + 1 for clause, _ in clauses)
    ]

    def match_sentence_at(first: int) -> SentenceMatch | None:
        clause, can_start = clauses[first]
        if not can_start:
            return None
        start = end_offsets[first] - len(clause)
        for name, pattern in _PATTERNS.items():
            if prefix_match := pattern.match(normalised_text, start):
                for last in reversed(
                    range(first, bisect_right(end_offsets, prefix_match.end()))
                ):
                    if full_match := pattern.fullmatch(
                        normalised_text, start, end_offsets[last]
                    ):
                        groups = {
                            group: value
                            for group, value in full_match.groupdict().items()
                            if value
                        }
                        return SentenceMatch(name, first, last, groups)
        return None

    first = 0
    while first < len(clauses):
        if sentence := match_sentence_at(first):
            yield sentence
        # Unknown-licence matches have no reliable end, so skipping them could miss the next sentence.
        is_known = sentence and not sentence.name.startswith("other_")
        first = sentence.last + 1 if is_known else first + 1


def _match_rule(rule: LicenseRule, sentences: list[SentenceMatch], start: int) -> int:
    """Match `rule` at `start` and return the exclusive end index, or `start` if it does not match."""
    pos = start
    for expected in rule.sentences.split():
        is_present = pos < len(sentences) and sentences[
            pos
        ].name == expected.removesuffix("?")
        if is_present and (
            pos == start
            or sentences[pos].first - sentences[pos - 1].last <= MAX_GAP + 1
        ):
            pos += 1
        elif not expected.endswith("?"):
            return start
    return pos


def _format_license_name(rule: LicenseRule, sentences: list[SentenceMatch]) -> str:
    groups = {
        group: value
        for sentence in sentences
        for group, value in sentence.parts.items()
    }
    name_parts = defaultdict(
        str,
        {group: SPDX_NAME_PARTS.get(group, value) for group, value in groups.items()},
    )
    if "version" in groups:
        name_parts["version"] = f"-{float(groups['version']):.1f}"
    return rule.license.format_map(name_parts)


def match_rules(
    sentences: list[SentenceMatch], rules: tuple[LicenseRule, ...] = RULES
) -> set[str]:
    """Return the licences that `sentences` declare. The first matching rule consumes a sentence."""
    licenses = set()
    for rule in rules:
        unmatched, pos = [], 0
        while pos < len(sentences):
            end = _match_rule(rule, sentences, pos)
            if end > pos:
                licenses.add(_format_license_name(rule, sentences[pos:end]))
            else:
                unmatched.append(sentences[pos])
            pos = max(end, pos + 1)
        sentences = unmatched
    return licenses


def _get_license_category(name: str) -> str:
    matches = (
        category
        for category, pattern in CATEGORY_PATTERNS.items()
        if re.match(pattern, name)
    )
    return next(matches, "unknown")


def recognise(text: str) -> tuple[list[str], str, list[str], str]:
    """Return a text's licences, strictest category, matched sentence names and SPDX expression."""
    sentences = list(find_license_sentences(text))
    spdx_tags = {
        " ".join(tag.strip(" \t.-").split()) for tag in _SPDX_TAG.findall(text)
    } - {""}
    expressions = sorted(
        match_rules(sentences) | spdx_tags or match_rules(sentences, (FALLBACK_RULE,))
    )
    licenses = sorted(
        {name for expr in expressions for name in _SPDX_NAME.findall(expr)}
    )
    category = max(
        map(_get_license_category, licenses), key=CATEGORIES.index, default="none"
    )
    operands = (
        f"({expr})" if " " in expr and len(expressions) > 1 else expr
        for expr in expressions
    )
    return (
        licenses,
        category,
        [sentence.name for sentence in sentences],
        " AND ".join(operands),
    )


def _scan_chunk(chunk: pa.RecordBatch) -> pa.Array:
    results = [recognise("")] * len(chunk)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(chunk["text"], LICENSE_CUE_PATTERN)
    )
    texts = chunk["text"].take(candidate_rows).cast(pa.large_binary())
    for row, text in zip(candidate_rows.to_pylist(), texts.to_pylist()):
        results[row] = recognise(text.decode(errors="replace"))
    return pa.array(results, _RESULT_TYPE)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared anywhere in `text` and add the results as columns.

    `licenses` holds the sorted, deduplicated SPDX identifiers and `license_category` the strictest
    of their categories. `license_sentences` names the matched sentences in text order, as evidence.
    `license_expression` joins all declarations with AND and preserves alternatives as OR. SPDX
    tags are accepted without validation.

    Null, empty or unlicensed text gets no licences and the category `none`. Rows are scanned
    independently, including duplicates, and a very long text is held in memory in full. Existing
    columns with the output names are replaced, and empty input gives empty output.
    """
    return_type = (
        "struct<licenses: array<string>, license_category: string,"
        " license_sentences: array<string>, license_expression: string>"
    )
    return with_struct_fields(docs, apply_text_kernel(_scan_chunk, return_type))
