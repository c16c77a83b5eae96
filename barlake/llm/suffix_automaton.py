"""A generalised word-level suffix automaton over multiple templates."""

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Accepts any contiguous word sequence from any template, using under two states per word.

    A sequence matches a template if it has at least ``min_words`` words or is the whole template.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]], min_words: int) -> None:
        self._moves: list[dict[bytes | int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        self._needed = [min(min_words, len(words)) for words in templates]
        prefixes, last_state = [], 0
        for template_id, words in enumerate(templates):
            for end, word in enumerate(words, 1):
                last_state = self._extend(last_state, word)
                prefixes.append((last_state, template_id, end))
            # The integer separator never equals a word, so matches cannot span templates.
            last_state = self._extend(last_state, template_id)
        self._places = self._template_places(prefixes)

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest accepted suffix at each word, if any."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, length, state

    def maximal_matches(
        self, words: Sequence[bytes]
    ) -> list[tuple[int, int, int, int]]:
        """Return maximal matches as sorted ``(template_id, start, template_start, length)``."""
        lengths = {}
        for end, length, state in self.matching_statistics(words):
            for template_id, template_end, suffix_length in self._places[state]:
                if (match_length := min(length, suffix_length)) >= self._needed[
                    template_id
                ]:
                    lengths[
                        template_id, end - match_length, template_end - match_length
                    ] = match_length
        return sorted((*match, length) for match, length in lengths.items())

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes | int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last_state: int, word: bytes | int) -> int:
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        new_state = self._add_state(max_lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        suffix_links[new_state] = target = transitions[state][word]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = self._add_state(
                max_lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[target] = suffix_links[new_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        return new_state

    def _template_places(
        self, prefixes: list[tuple[int, int, int]]
    ) -> list[list[tuple]]:
        """List ``(template_id, end, suffix_length)`` per state for suffixes long enough to match."""
        suffix_lengths: list[dict[tuple[int, int], int]] = [{} for _ in self._moves]
        for state, template_id, end in prefixes:
            while self._longest[state] >= self._needed[template_id]:
                suffix_lengths[state][template_id, end] = self._longest[state]
                state = self._links[state]
        for state in sorted(
            range(1, len(suffix_lengths)), key=self._longest.__getitem__
        ):
            suffix_lengths[state] = (
                suffix_lengths[self._links[state]] | suffix_lengths[state]
            )
        return [
            [(*position, length) for position, length in matches.items()]
            for matches in suffix_lengths
        ]
