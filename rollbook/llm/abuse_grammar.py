"""A weighted grammar for scoring abusive clauses, and its lexicon.

The lexicon maps each word to a role. A cascade of five small transducers processes a clause's roles, each feeding
the next: negation, reported speech, insult, threat and target. They are composed into a single transducer, and a
clause's score is the weight of its path:

    you are an idiot        4       I will hurt you              3.5
    what an idiot           1       I will never hurt you        0
    you are not an idiot    0       they said I will hurt you    0.1
"""

from collections.abc import Iterable
from enum import IntEnum
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import find_run_starts
from rollbook.llm.transducers import Arc, CompiledTransducer, Transducer, compose

# The lexicon never assigns ATTACK: the insult and threat transducers emit it when they match.
Role = IntEnum(
    "Role", "OTHER BREAK INSULT VIOLENCE INTENT TARGET NEGATION REPORT ATTACK", start=0
)

# Common words for each role in English, German, French and Spanish. Additional insults are learned from labels.
# Words that have a different meaning in another of these languages are excluded.
SEED_WORDS = {
    Role.BREAK: ". but however aber sondern mais pero sino",
    Role.INSULT: """
        asshole bastard bitch clown cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron
        morons pathetic scum stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    Role.VIOLENCE: """
        hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        égorger frapper tuer
        apuñalar golpear matar""",
    Role.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    Role.TARGET: "you you're your yourself bist dich dir euch toi tu vous eres tú usted",
    Role.NEGATION: """
        ain't aren't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        jamás nunca""",
    Role.REPORT: """
        alleged called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb
        dit écrit
        dijo escribió llamó""",
}

# A lexicon entry ending in this wildcard matches every word that starts with the preceding stem.
STEM_WILDCARD = "*"

# Scope, in following words, of a negation, a stated intent, and a target or attack.
NEGATION_REACH = 3
INTENT_REACH = 3
TARGET_REACH = 5

INSULT_WEIGHT = 1.0
PILED_INSULT_WEIGHT = 1.5
THREAT_WEIGHT = 0.5
TARGET_WEIGHT = 3.0
REPORTED_WEIGHT = 0.1

MATCH_SCHEMA = "struct<n_tokens: bigint, n_clauses: bigint, clause_weight: double, worst_clause: string>"

_HOSTILE_ROLES = (Role.INSULT, Role.VIOLENCE)


def _negation_transition(words_left: int, role: int) -> Arc:
    """Neutralize a hostile word within the scope of a negation, and any hostile words directly after it."""
    if role == Role.NEGATION:
        return Arc(NEGATION_REACH, Role.OTHER)
    if words_left and role in _HOSTILE_ROLES:
        return Arc(1, Role.OTHER)
    return Arc(max(words_left - 1, 0), role)


def _reported_speech_transition(reporting: bool, role: int) -> Arc:
    """Down-weight hostile words between a reporting verb and the end of the clause."""
    if reporting and role in _HOSTILE_ROLES:
        return Arc(True, Role.OTHER, REPORTED_WEIGHT)
    return Arc(reporting or role == Role.REPORT, role)


def _insult_transition(after_insult: bool, role: int) -> Arc:
    """Tag an insult as an attack, with a higher weight if it directly follows another insult."""
    if role == Role.INSULT:
        return Arc(
            True, Role.ATTACK, PILED_INSULT_WEIGHT if after_insult else INSULT_WEIGHT
        )
    return Arc(False, role)


def _threat_transition(words_left: int, role: int) -> Arc:
    """Tag a violent verb as an attack only within the scope of a stated intent."""
    if words_left and role == Role.VIOLENCE:
        return Arc(0, Role.ATTACK, THREAT_WEIGHT)
    return Arc(INTENT_REACH if role == Role.INTENT else max(words_left - 1, 0), role)


def _target_transition(waiting: tuple[int, int], role: int) -> Arc:
    """Add weight when an attack and a second-person word occur close together, in either order."""
    pending_role, words_left = waiting
    if role not in (Role.TARGET, Role.ATTACK):
        return Arc(
            (pending_role, words_left - 1) if words_left > 1 else (Role.OTHER, 0), role
        )
    if words_left and role != pending_role:
        return Arc((Role.OTHER, 0), role, TARGET_WEIGHT)
    return Arc((role, TARGET_REACH), role)


TRANSDUCER_CASCADE = (
    Transducer(0, _negation_transition),
    Transducer(False, _reported_speech_transition),
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer((Role.OTHER, 0), _target_transition),
)


@cache
def clause_machine() -> CompiledTransducer:
    """Compile the transducer cascade into a single transition table."""
    return CompiledTransducer(reduce(compose, TRANSDUCER_CASCADE), len(Role))


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase words, with a "." token at the end of each sentence, line and text."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    for pattern, replacement in (
        (r"[^\pL\pN\pM' .!?;\n]+|\B'+|'+\B", " "),
        (r"[.!?;\n]+", " . "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    terminated = pc.binary_join_element_wise(
        normalized, pa.scalar(".", normalized.type), pa.scalar(" ", normalized.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


class Lexicon:
    """Maps seed words and learned insults to roles. An insult is a whole word or a stem ending in `STEM_WILDCARD`."""

    def __init__(self, insults: Iterable[str] = ()):
        self.words: dict[str, Role] = {}
        self.stems: dict[int, list[str]] = {}
        for entry in insults:
            if entry.endswith(STEM_WILDCARD):
                self.stems.setdefault(len(entry) - 1, []).append(entry[:-1])
            else:
                self.words[entry] = Role.INSULT
        self.words |= {
            word: role for role, words in SEED_WORDS.items() for word in words.split()
        }

    def roles(self, tokens: pa.Array) -> np.ndarray:
        """Return the role of each token, looking up each distinct token only once."""
        encoded = tokens.dictionary_encode()
        word_indices = pc.index_in(
            encoded.dictionary, pa.array(list(self.words), tokens.type)
        ).fill_null(-1)
        roles = np.array([*self.words.values(), Role.OTHER], np.uint8)[
            word_indices.to_numpy()
        ]
        for length, stems in self.stems.items():
            matches_stem = pc.is_in(
                pc.utf8_slice_codeunits(encoded.dictionary, 0, length),
                pa.array(stems, tokens.type),
            )
            roles[
                matches_stem.to_numpy(zero_copy_only=False) & (roles == Role.OTHER)
            ] = Role.INSULT
        return roles[encoded.indices.to_numpy()]


def match_clauses(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    """Return each text's token count, weighted clause count, total weight and first highest-weighted clause.

    A clause without a hostile word always has zero weight, so the transducer only runs on clauses that contain one.
    """
    token_lists = tokens_of(texts)
    tokens = token_lists.flatten()
    text_offsets = token_lists.offsets.to_numpy()
    roles = lexicon.roles(tokens)
    ends = np.flatnonzero(roles == Role.BREAK)
    starts = np.concatenate([[0], ends[:-1] + 1])
    clause_indices = np.searchsorted(
        ends, np.flatnonzero(np.isin(roles, _HOSTILE_ROLES))
    )
    clause_indices = clause_indices[find_run_starts(clause_indices)]
    text_indices = np.searchsorted(text_offsets, starts[clause_indices], "right") - 1

    clause_counts = np.zeros(len(texts), np.int64)
    total_weights = np.zeros(len(texts))
    max_weights = np.zeros(len(texts))
    worst_clauses: list[str | None] = [None] * len(texts)
    for i, start, end in zip(
        text_indices.tolist(),
        starts[clause_indices].tolist(),
        ends[clause_indices].tolist(),
        strict=True,
    ):
        weight = clause_machine().weigh(roles[start:end].tolist())
        clause_counts[i] += weight > 0
        total_weights[i] += weight
        if weight > max_weights[i]:
            max_weights[i], worst_clauses[i] = weight, " ".join(
                tokens[start:end].to_pylist()
            )
    fields = [
        np.diff(text_offsets).astype(np.int64),
        clause_counts,
        total_weights,
        pa.array(worst_clauses, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_tokens", "n_clauses", "clause_weight", "worst_clause"]
    )
