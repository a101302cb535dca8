"""Detect license text in documents with word-level template matching.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Punctuation, line
breaks and comment markers between words are ignored. In a template, plain words are required and

    [ and noninfringement ]   is optional,
    ( license | licence )     matches one of the alternatives,
    <holder:12>               is a wildcard matching zero to twelve words.

Each template is compiled into an acyclic NFA, which is run from all start positions in a batch at once.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8
from tillhouse.llm.license_templates import TEMPLATES, Template

MARKUP = re.compile(rb"<\w+:(\d+)>|[\[\]()|]|[0-9a-z\x80-\xff]+")
CLOSING_BRACKETS = {b"[": b"]", b"(": b")"}

# Sentinel word ids: out-of-vocabulary word, wildcard transition and epsilon transition.
OTHER_WORD, ANY_WORD, NO_WORD = -1, -2, -3

MATCH_FIELDS = (
    "start bigint, end bigint, label string, template string, confidence double"
)


@dataclass(frozen=True)
class Automaton:
    """NFA where `edges[state]` lists (word id, next state). States are topologically sorted; the last one accepts."""

    edges: list[list[tuple[int, int]]]

    def longest_matches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) of the longest match per start position, within the text boundaries in `offsets`."""
        ((first_word_id, _),) = self.edges[0]
        starts = np.flatnonzero(word_ids == first_word_id)
        text_ends = offsets[offsets.searchsorted(starts, "right")]
        # Each NFA thread packs its index into `starts` in the high 32 bits and its next word position in the low 32.
        pending = defaultdict(list, {0: [np.arange(len(starts)) << 32 | starts]})
        accept_state = len(self.edges) - 1
        while pending and (state := min(pending)) < accept_state:
            incoming = pending.pop(state)
            threads = (
                np.unique(np.concatenate(incoming))
                if len(incoming) > 1
                else incoming[0]
            )
            active = threads[threads & 0xFFFFFFFF < text_ends[threads >> 32]]
            for word_id, next_state in self.edges[state]:
                if word_id == NO_WORD:
                    advanced = threads
                else:
                    advanced = (
                        active
                        if word_id == ANY_WORD
                        else active[word_ids[active & 0xFFFFFFFF] == word_id]
                    ) + 1
                if len(advanced):
                    pending[next_state].append(advanced)
        if pending:
            accepted = np.unique(np.concatenate(pending[accept_state]))[::-1]
            longest = accepted[arrays.is_run_start(accepted >> 32)]
            yield from zip(
                starts[longest >> 32].tolist(), (longest & 0xFFFFFFFF).tolist()
            )


def compile_template(markup: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Compile a template, which must start with a required word, into an NFA. Adds new words to `vocabulary`."""
    edges: list[list[tuple[int, int]]] = [[]]
    group_stack: list[tuple[bytes, int, list[int]]] = []

    def add_state(*incoming_edges: tuple[int, int]) -> int:
        for source, word_id in incoming_edges:
            edges[source].append((word_id, len(edges)))
        edges.append([])
        return len(edges) - 1

    state = 0
    for token_match in MARKUP.finditer(markup.encode().lower()):
        token = token_match[0]
        if state == 0 and token[:1] in b"<[(":
            raise ValueError(f"a template must start with a mandatory word: {markup!r}")
        if token_match[1]:
            for _ in range(int(token_match[1])):
                state = add_state((state, ANY_WORD), (state, NO_WORD))
        elif token in CLOSING_BRACKETS:
            group_stack.append(
                (CLOSING_BRACKETS[token], state, [state] if token == b"[" else [])
            )
        elif token in b"|])":
            if not group_stack or token not in (b"|", group_stack[-1][0]):
                raise ValueError(f"misplaced {token.decode()} in template {markup!r}")
            _, entry_state, exit_states = (
                group_stack[-1] if token == b"|" else group_stack.pop()
            )
            exit_states.append(state)
            state = (
                entry_state
                if token == b"|"
                else add_state(*((source, NO_WORD) for source in exit_states))
            )
        else:
            state = add_state((state, vocabulary.setdefault(token, len(vocabulary))))
    if group_stack or state == 0:
        raise ValueError(f"incomplete template {markup!r}")
    return Automaton(edges)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's doc_id, n_words and `matches` (start, end, label, template, confidence) in text order.

    Word positions are zero-based and `end` is exclusive. Each template reports its longest match at every start
    position, so matches may overlap. Rows are scanned independently, without a shuffle. Null or empty text has
    no words and no matches, null ids and duplicate rows are preserved, and other columns are ignored.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [compile_template(template.markup, vocabulary) for template in templates]
    template_metadata = [
        (template.label, template.name, template.confidence) for template in templates
    ]
    match_type = pa.struct(
        dict(
            start=pa.int64(),
            end=pa.int64(),
            label=pa.string(),
            template=pa.string(),
            confidence=pa.float64(),
        )
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_array = pa.array(list(vocabulary), pa.large_binary())
        for batch in arrays.slice_batches(batches):
            words, offsets = arrays.words(
                batch["data"], arrays.ALPHANUMERIC_OR_NOT_ASCII
            )
            word_ids = (
                pc.index_in(words, vocabulary_array).fill_null(OTHER_WORD).to_numpy()
            )
            matches: list[list[tuple]] = [[] for _ in range(len(batch))]
            for automaton, metadata in zip(automata, template_metadata):
                for start, end in automaton.longest_matches(word_ids, offsets):
                    row = offsets.searchsorted(start, "right") - 1
                    matches[row].append(
                        (start - offsets[row], end - offsets[row], *metadata)
                    )
            matches_array = pa.array(list(map(sorted, matches)), pa.list_(match_type))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "matches": matches_array,
                }
            )

    texts = docs.select(docs["doc_id"].cast("long"), utf8().alias("data"))
    return texts.mapInArrow(
        scan_batches,
        f"doc_id bigint, n_words bigint, matches array<struct<{MATCH_FIELDS}>>",
    )
