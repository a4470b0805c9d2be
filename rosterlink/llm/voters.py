"""Lexicon and regex voters (labeling functions) for toxicity, and hashed term features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rosterlink.llm.text_arrays import (
    HashLookup,
    TextBuffer,
    alphanumeric,
    owners,
    apply_text_udf,
)

# A term is a whole word or a stem (a fixed-length byte prefix of a longer word). Stems let the
# model generalize to related words. The top bits of a term's hash hold the index of its form.
STEM_BYTES = (4, 5, 6, 7)
FORMS = ("words", *(f"stems_of_{length}" for length in STEM_BYTES))
FORM_SHIFT = 60

# Abusive English words with no benign everyday meaning, by category, and polite words, which vote
# non-toxic. Words that are offensive only in some corpora are mined from labels instead.
ABUSE_LEXICONS = {
    "stupidity": "cretin dimwit dumbass halfwit idiot idiots imbecile moron morons nitwit",
    "contempt": "asshole bastard dickhead dipshit douchebag jackass lowlife scumbag twat wanker",
    "sexist": "bitch bitches cunt skank slut sluts whore whores",
    "dehumanising": "degenerates scum subhuman subhumans",
    "profanity": "bullshit fuck fucked fucker fucking goddamn motherfucker shit shitty",
}
COURTESY_LEXICON = (
    "apologies appreciate grateful kindly please regards sincerely thank thanks welcome"
)

# RE2 patterns for lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"\b(?:kill yourself|drop dead|hope you die|(?:will|gonna) (?:kill|hurt) you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}


class HashedTerms:
    """The hash and source `row` of every term in a batch of texts, after ASCII lowercasing."""

    def __init__(self, batch: pa.Array):
        texts = TextBuffer(pc.ascii_lower(batch), alphanumeric)
        starts = texts.word_starts
        ends = texts.word_ends
        row_idx = owners(texts.word_bounds)
        rows, hashes = [row_idx], [texts.word_hashes()]
        for length in STEM_BYTES:
            long_word_idx = np.flatnonzero(ends - starts > length)
            rows.append(row_idx[long_word_idx])
            hashes.append(texts.prefix_hashes(starts[long_word_idx], length))
        tagged_hashes = [
            h >> 64 - FORM_SHIFT | form_id << FORM_SHIFT
            for form_id, h in enumerate(hashes)
        ]
        self.row = np.concatenate(rows)
        self.hashes = np.concatenate(tagged_hashes).view(np.int64)
        self.words = np.diff(texts.word_bounds)


def prominence(hit_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return length-normalized hit counts, saturating at 1 for two hits plus one per 100 words."""
    return np.minimum(hit_counts / (2 + word_counts / 100), 1)


@dataclass(frozen=True)
class Voter:
    """A labeling function that fires if a text matches `pattern` or contains any of the `terms`.

    It abstains otherwise. The combined prominence of the matched terms must exceed
    `min_prominence`, which is meant for terms that occasionally occur in non-toxic texts too.
    """

    name: str
    terms: tuple[int, ...] = ()
    pattern: str | None = None
    says_toxic: bool = True
    min_prominence: float = 0.0


def lexicon_voter(name: str, words: str, says_toxic: bool = True) -> Voter:
    """Build a voter that matches whole words from the space-separated `words`."""
    hashes = HashedTerms(pa.array([words])).hashes
    return Voter(
        name, tuple(hashes[hashes >> FORM_SHIFT == 0].tolist()), says_toxic=says_toxic
    )


def english_voters() -> list[Voter]:
    """Return the built-in English voters, which require no labels."""
    return [
        *(lexicon_voter(category, words) for category, words in ABUSE_LEXICONS.items()),
        lexicon_voter("courtesy", COURTESY_LEXICON, says_toxic=False),
        *(Voter(name, pattern=pattern) for name, pattern in PATTERNS.items()),
    ]


class VoterEnsemble:
    """A set of voters, indexed for vectorized evaluation on batches of texts."""

    def __init__(self, voters: Sequence[Voter]):
        self._voters = voters
        terms = [term for voter in voters for term in voter.terms]
        self._listed = HashLookup(np.array(terms, dtype=np.int64))
        self._lexicons = {
            bit: np.isin(self._listed.hashes, v.terms)
            for bit, v in enumerate(voters)
            if v.terms
        }
        self._patterns = {
            bit: voter.pattern for bit, voter in enumerate(voters) if voter.pattern
        }

    def vote(self, batch: pa.Array, terms: HashedTerms) -> np.ndarray:
        """Return a bitmask per text, with bit v set if voter v fires, given the batch's `terms`."""
        bitmasks = np.zeros(len(batch), dtype=np.int64)
        positions, vocab_idx = self._listed.find(terms.hashes)
        for bit, in_lexicon in self._lexicons.items():
            hit_counts = np.bincount(
                terms.row[positions[in_lexicon[vocab_idx]]], minlength=len(batch)
            )
            bitmasks[
                prominence(hit_counts, terms.words) > self._voters[bit].min_prominence
            ] |= (1 << bit)
        # Prefilter with one combined regex so that each pattern runs on only a few candidates.
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self._patterns.values()
        )
        lowercased = pc.ascii_lower(batch).fill_null("")
        candidates = np.flatnonzero(
            pc.match_substring_regex(lowercased, combined_pattern)
        )
        for bit, pattern in self._patterns.items():
            matches = np.flatnonzero(
                pc.match_substring_regex(lowercased.take(candidates), pattern)
            )
            bitmasks[candidates[matches]] |= 1 << bit
        return bitmasks


def votes(voters: Sequence[Voter]) -> Column:
    """Return a bitmask column in which bit v is set if voter v fires on `text`."""
    ensemble = VoterEnsemble(voters)
    return apply_text_udf(
        lambda batch: pa.array(ensemble.vote(batch, HashedTerms(batch))), "long"
    )
