"""Stop words: articles, prepositions, conjunctions, pronouns and auxiliary verbs."""

_WORDS_BY_LANGUAGE = {
    "English": """a an the and or but of to in on at by for from with as that this it not is are was were be been has
        have had do does can will""",
    "German": """der die das den dem des ein eine einen und oder aber von zu in im auf mit für als sich es nicht ist
        sind war hat wird""",
    "French": """le la les un une des du de et ou mais à au dans en sur par pour avec que qui ce il ne pas est sont
        ont""",
    "Spanish": """el la los las un una y o pero de del a al en por para con que se su lo no es son ha""",
}

COMMON_WORDS = frozenset(
    word for words in _WORDS_BY_LANGUAGE.values() for word in words.split()
)
