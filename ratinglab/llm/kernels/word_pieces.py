"""Greedy longest-match token counts in linear time (Song et al., 2021, Fast WordPiece)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from ratinglab.llm.kernels.words import MEBIBYTE, WordCache, map_in_chunks, split_words

WORD_START, PIECE_START, DEAD_END = 0, 1, -1

# For each state of the trie: its children by character, its failure link, and how many tokens
# are popped on following that link.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def build_automaton(
    initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
) -> Automaton:
    """Build the WordPiece automaton from word-initial and continuation pieces."""
    children: list[dict[str, int]] = [{}, {}]
    terminal_states = set()
    for root, pieces in (
        (WORD_START, initial_pieces),
        (PIECE_START, continuation_pieces),
    ):
        for piece in pieces:
            state = root
            for character in piece:
                state = children[state].setdefault(character, len(children))
                if state == len(children):
                    children.append({})
            terminal_states.add(state)

    links = [DEAD_END] * len(children)
    pops = [0] * len(children)
    queue = deque([WORD_START, PIECE_START])
    while queue:
        parent = queue.popleft()
        for character, state in children[parent].items():
            queue.append(state)
            if state in terminal_states:
                links[state], pops[state] = PIECE_START, 1
                continue
            link, n_popped = links[parent], pops[parent]
            while link != DEAD_END and character not in children[link]:
                link, n_popped = links[link], n_popped + pops[link]
            if link != DEAD_END:
                links[state], pops[state] = children[link][character], n_popped
    return children, links, pops


def count_pieces(automaton: Automaton, word: str) -> int:
    """Count the pieces in `word` under greedy matching, or return 0 if it cannot be tokenized."""
    children, links, pops = automaton
    state, count = WORD_START, 0
    for character in word:
        while (next_state := children[state].get(character)) is None:
            state, count = links[state], count + pops[state]
            if state == DEAD_END:
                return 0
        state = next_state
    while state > PIECE_START:
        state, count = links[state], count + pops[state]
    return count if state == PIECE_START else 0


def count_texts(texts: pa.Array, automaton: Broadcast) -> pa.StructArray:
    """Count the words, tokens and unknown words in each text."""
    # Workers reuse broadcast values across tasks, so a word cache stored there is reused too.
    worker_state = automaton.value
    if "cache" not in worker_state:
        tables = worker_state["automaton"]
        worker_state["cache"] = WordCache(
            lambda words: pa.array(
                [count_pieces(tables, word) for word in words], pa.int32()
            )
        )

    def count_chunk(chunk: pa.Array) -> dict:
        words = split_words(chunk)
        n_pieces = worker_state["cache"](words.vocabulary)
        n_unknown = words.total(pc.equal(n_pieces, 0))
        n_tokens = words.total(n_pieces) + n_unknown
        return {"n_words": words.counts, "n_tokens": n_tokens, "n_unknown": n_unknown}

    return map_in_chunks(texts, 4 * MEBIBYTE, count_chunk)
