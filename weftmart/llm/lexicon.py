"""Lexicon and tokenizer that map text to clause grammar symbols."""

import re
from collections.abc import Callable

from weftmart.llm.clause_grammar import Symbol
from weftmart.llm.workers import BoundedCache

# English words grouped by grammar symbol. Insults in other languages are learned from labels.
_WORDS_BY_SYMBOL = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch bitches clown clowns cretin cretins dimwit
        disgusting dumb dumbass idiot idiotic idiots imbecile imbeciles jackass jerk jerks loser
        losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless
    """,
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total totally utter utterly",
    Symbol.HARM: "beat choke destroy hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENT: "going gonna i'd i'll let's shall should wanna want we'll will would",
    Symbol.TARGET: """
        he he's her him she she's them they they're u ya you you're your yourself yourselves
    """,
    Symbol.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody not
        shouldn't wasn't weren't won't wouldn't
    """,
    Symbol.REPORT: """
        alleged called calls claimed claims quoted reported said says shouted told wrote yelled
    """,
}
_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}

_LETTERS = r"[^\W\d_]+(?:'[^\W\d_]+)*"
_WORD = re.compile(_LETTERS)
_TOKEN = re.compile(
    rf'(?P<WORD>{_LETTERS})|(?P<END>[.!?;,:|]+)|(?P<OPEN_QUOTE>^"|[“«„])|(?P<CLOSE_QUOTE>["”»])'
)


def extract_words(text: bytes) -> list[str]:
    """Return the words in ``text``, normalised for lexicon lookup."""
    return _WORD.findall(_normalise_text(text))


def symbol_reader(insult_stems: tuple[str, ...]) -> Callable[[bytes], bytes]:
    """Return a function that converts text to grammar symbols.

    A word outside the lexicon is an insult if one of ``insult_stems`` is a proper prefix of it.
    An exact match doesn't count, because the stem alone is often a harmless word.
    """

    def classify_token(token: re.Match) -> Symbol:
        if token.lastgroup != "WORD":
            return Symbol[token.lastgroup]
        fallback = (
            Symbol.INSULT if token[0][:-1].startswith(insult_stems) else Symbol.WORD
        )
        return _SYMBOL_BY_WORD.get(token[0], fallback)

    symbol_cache = BoundedCache(
        lambda chunk: bytes(
            map(classify_token, _TOKEN.finditer(_normalise_text(chunk)))
        ),
        megabytes=60,
    )
    return lambda text: b"".join(
        map(symbol_cache.__getitem__, text.replace(b"\n", b" . ").split())
    )


def _normalise_text(text: bytes) -> str:
    return text.decode(errors="replace").lower().replace("’", "'")
