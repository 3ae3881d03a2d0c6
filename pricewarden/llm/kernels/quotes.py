"""Parse a message into its unquoted text and the passages it quotes."""

import hashlib
import itertools
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

# Quote markers at the start of a line; each ">" adds one nesting level.
_QUOTE_PREFIX = re.compile(r"(?:[ \t]{0,3}>)*+")
_CODE_FENCE = re.compile(rf"{_QUOTE_PREFIX.pattern}\s*(?:```|~~~)")
_REPL_PROMPT = re.compile(r"(?:[> \t]*[ \t])?>>>(?:\s*$| (?!>))")
_REPL_PROMPT_DEPTH = 3
# The attribution line that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|écrit|escribió)\b.{0,80}:\s*$")
_PASSAGE_END = re.compile(r"(?<=[.!?])\s+|\n\n")
_WORD = re.compile(r"\w+")


def parse_message(text: str) -> dict:
    """Return ``own_text`` and distinct ``passages`` as (level, digest, weight); level 0 is unquoted.

    A passage is a sentence normalized to its case-folded words, so its digest is unaffected by the
    re-wrapping, indentation and trimming that quoting introduces. Its weight is its length. A level
    with no words becomes one passage of its non-whitespace characters. ``wholes`` hashes each level
    as one passage, both alone and combined with the level it quotes. ``quotes`` counts quoted levels.
    """
    unquoted_parts, blocks = [], defaultdict(list)
    for level, lines in itertools.groupby(
        _parse_quote_levels(text), key=lambda line: line[0]
    ):
        block = [content for _, content in lines]
        if not level:
            unquoted_parts.append("\n".join(block).strip("\r\n"))
        blocks[level].append("\n".join(map(str.strip, block)))
    sentences = {
        level: _split_sentences("\n\n".join(parts)) for level, parts in blocks.items()
    }
    level_texts = sorted(
        (level, " ".join(group)) for level, group in sentences.items() if group
    )
    nested = [
        (level, f"{outer}>{inner}")
        for (level, outer), (_, inner) in itertools.pairwise(level_texts)
    ]
    distinct = (
        (level, passage)
        for level, group in sentences.items()
        for passage in dict.fromkeys(group)
    )
    return {
        "own_text": "\n\n".join(part for part in unquoted_parts if part.strip()),
        "quotes": sum(level > 0 for level, _ in level_texts),
        "wholes": list(itertools.starmap(_hash_passage, level_texts + nested)),
        "passages": list(itertools.starmap(_hash_passage, distinct)),
    }


def _split_sentences(text: str) -> list[str]:
    normalized = unicodedata.normalize("NFKC", text).casefold()
    sentences = (
        " ".join(_WORD.findall(sentence)) for sentence in _PASSAGE_END.split(normalized)
    )
    return list(filter(None, sentences)) or "".join(normalized.split()).split()


def _hash_passage(level: int, words: str) -> tuple[int, bytes, int]:
    return level, hashlib.blake2b(words.encode(), digest_size=12).digest(), len(words)


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Return each line's quote level and content, skipping attribution lines that precede a quote."""
    raw_lines = text.split("\n")
    levels = [_QUOTE_PREFIX.match(line)[0].count(">") for line in raw_lines]
    if ">>>" in text:
        levels = _adjust_levels_for_prompts(raw_lines, levels)
    if "```" in text or "~~~" in text:
        levels = _adjust_levels_for_fences(raw_lines, levels)
    lines = [
        (level, line.split(">", level)[-1])
        for level, line in zip(levels, raw_lines, strict=True)
    ]
    non_blank_indices = [i for i, (_, content) in enumerate(lines) if content.strip()]
    attribution_indices = {
        i
        for i, next_index in itertools.pairwise(non_blank_indices)
        if lines[next_index][0] > lines[i][0] and _ATTRIBUTION.search(lines[i][1])
    }
    return (line for i, line in enumerate(lines) if i not in attribution_indices)


def _adjust_levels_for_prompts(lines: list[str], levels: list[int]) -> list[int]:
    """Treat ``>>>`` as a REPL prompt, unless an adjacent quote is at most one level shallower."""
    prompt_flags = (bool(_REPL_PROMPT.match(line)) for line in lines)
    grouped = itertools.groupby(zip(levels, prompt_flags, strict=True))
    runs = [(level, is_prompt, len(list(run))) for (level, is_prompt), run in grouped]
    quote_levels = [0, *(0 if is_prompt else level for level, is_prompt, _ in runs), 0]
    adjusted = []
    for i, (level, is_prompt, length) in enumerate(runs):
        is_code = is_prompt and max(quote_levels[i], quote_levels[i + 2]) < level - 1
        adjusted += [level - _REPL_PROMPT_DEPTH * is_code] * length
    return adjusted


def _adjust_levels_for_fences(lines: list[str], levels: list[int]) -> list[int]:
    """Assign lines in a fenced code block the quote level of the fences, regardless of their prefix."""
    adjusted, fence_start = list(levels), None
    for i, line in enumerate(lines):
        if fence_start is not None and levels[i] < levels[fence_start]:
            fence_start = None
        if not _CODE_FENCE.match(line):
            continue
        if fence_start is None:
            fence_start = i
        elif levels[i] == levels[fence_start]:
            adjusted[fence_start:i], fence_start = [levels[i]] * (i - fence_start), None
    return adjusted
