"""Spanish stemming: the published Snowball Spanish algorithm, as a small helper.

It runs only on the distinct words of a vocabulary (inside a pandas UDF), never
once per row of a table: a catalogue's titles repeat a few thousand words.
"""

from __future__ import annotations

import functools

VOWELS = set("aeiouáéíóúü")

# Suffix lists of the Snowball Spanish stemmer, by step.
PRONOUNS = ("me", "se", "sela", "selo", "selas", "selos", "la", "le", "lo", "las", "les", "los", "nos")
PRONOUN_VERB_ACCENTED = {"iéndo": "iendo", "ándo": "ando", "ár": "ar", "ér": "er", "ír": "ir"}
PRONOUN_VERB_PLAIN = ("ando", "iendo", "ar", "er", "ir")

STEP1_DELETE = ("anza", "anzas", "ico", "ica", "icos", "icas", "ismo", "ismos", "able", "ables", "ible",
                "ibles", "ista", "istas", "oso", "osa", "osos", "osas", "amiento", "amientos", "imiento",
                "imientos")
STEP1_IC = ("adora", "ador", "ación", "adoras", "adores", "aciones", "ante", "antes", "ancia", "ancias")
STEP1_LOG = ("logía", "logías")
STEP1_U = ("ución", "uciones")
STEP1_ENTE = ("encia", "encias")
STEP1_AMENTE = ("amente",)
STEP1_MENTE = ("mente",)
STEP1_IDAD = ("idad", "idades")
STEP1_IV = ("iva", "ivo", "ivas", "ivos")
STEP1_ALL = (STEP1_DELETE + STEP1_IC + STEP1_LOG + STEP1_U + STEP1_ENTE + STEP1_AMENTE + STEP1_MENTE
             + STEP1_IDAD + STEP1_IV)

STEP2A = ("ya", "ye", "yan", "yen", "yeron", "yendo", "yo", "yó", "yas", "yes", "yais", "yamos")
STEP2B_GU = ("en", "es", "éis", "emos")
STEP2B_DELETE = (
    "arían", "arías", "arán", "arás", "aríais", "aría", "aréis", "aríamos", "aremos", "ará", "aré",
    "erían", "erías", "erán", "erás", "eríais", "ería", "eréis", "eríamos", "eremos", "erá", "eré",
    "irían", "irías", "irán", "irás", "iríais", "iría", "iréis", "iríamos", "iremos", "irá", "iré",
    "aba", "ada", "ida", "ía", "ara", "iera", "ad", "ed", "id", "ase", "iese", "aste", "iste", "an",
    "aban", "ían", "aran", "ieran", "asen", "iesen", "aron", "ieron", "ado", "ido", "ando", "iendo",
    "ió", "ar", "er", "ir", "as", "abas", "adas", "idas", "ías", "aras", "ieras", "ases", "ieses",
    "ís", "áis", "abais", "íais", "arais", "ierais", "aseis", "ieseis", "asteis", "isteis", "ados",
    "idos", "amos", "ábamos", "íamos", "imos", "áramos", "iéramos", "iésemos", "ásemos",
)
STEP3_DELETE = ("os", "a", "o", "á", "í", "ó")
STEP3_GU = ("e", "é")

ACUTE = str.maketrans("áéíóú", "aeiou")


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _regions(w: str) -> tuple[int, int, int]:
    """(rv, r1, r2) start offsets as the algorithm defines them."""
    n = len(w)

    def after_vowel_consonant(start: int) -> int:
        for i in range(start + 1, n):
            if w[i] not in VOWELS and w[i - 1] in VOWELS:
                return i + 1
        return n

    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1) if r1 < n else n
    rv = n
    if n >= 2:
        if w[1] not in VOWELS:
            # Second letter a consonant: the region after the next vowel.
            rv = next((i + 1 for i in range(2, n) if w[i] in VOWELS), n)
        elif w[0] in VOWELS:
            # First two letters vowels: the region after the next consonant.
            rv = next((i + 1 for i in range(2, n) if w[i] not in VOWELS), n)
        else:
            # Consonant then vowel: the region after the third letter.
            rv = 3 if n >= 3 else n
    return rv, r1, r2


@functools.lru_cache(maxsize=65536)
def stem(word: str) -> str:
    """Snowball Spanish stem of one lowercase word."""
    w = word
    if len(w) < 2:
        return w.translate(ACUTE)
    rv, r1, r2 = _regions(w)

    # Step 0: attached pronoun after a gerund or infinitive.
    pron = _longest(w, PRONOUNS)
    if pron is not None:
        before = w[: len(w) - len(pron)]
        verb = _longest(before, tuple(PRONOUN_VERB_ACCENTED) + PRONOUN_VERB_PLAIN + ("yendo",))
        if verb is not None and len(before) - len(verb) >= rv:
            if verb in PRONOUN_VERB_ACCENTED:
                w = before[: len(before) - len(verb)] + PRONOUN_VERB_ACCENTED[verb]
            elif verb == "yendo":
                if before[: len(before) - len(verb)].endswith("u"):
                    w = before
            else:
                w = before

    # Step 1: standard suffixes.
    step1_done = False
    suf = _longest(w, STEP1_ALL)
    if suf is not None:
        start = len(w) - len(suf)
        if suf in STEP1_DELETE:
            if start >= r2:
                w, step1_done = w[:start], True
        elif suf in STEP1_IC:
            if start >= r2:
                w, step1_done = w[:start], True
                if w.endswith("ic") and len(w) - 2 >= r2:
                    w = w[:-2]
        elif suf in STEP1_LOG:
            if start >= r2:
                w, step1_done = w[:start] + "log", True
        elif suf in STEP1_U:
            if start >= r2:
                w, step1_done = w[:start] + "u", True
        elif suf in STEP1_ENTE:
            if start >= r2:
                w, step1_done = w[:start] + "ente", True
        elif suf in STEP1_AMENTE:
            if start >= r1:
                w, step1_done = w[:start], True
                if w.endswith("iv") and len(w) - 2 >= r2:
                    w = w[:-2]
                    if w.endswith("at") and len(w) - 2 >= r2:
                        w = w[:-2]
                else:
                    for tail in ("os", "ic", "ad"):
                        if w.endswith(tail) and len(w) - 2 >= r2:
                            w = w[:-2]
                            break
        elif suf in STEP1_MENTE:
            if start >= r2:
                w, step1_done = w[:start], True
                tail = _longest(w, ("ante", "able", "ible"))
                if tail is not None and len(w) - len(tail) >= r2:
                    w = w[: len(w) - len(tail)]
        elif suf in STEP1_IDAD:
            if start >= r2:
                w, step1_done = w[:start], True
                tail = _longest(w, ("abil", "ic", "iv"))
                if tail is not None and len(w) - len(tail) >= r2:
                    w = w[: len(w) - len(tail)]
        elif suf in STEP1_IV:
            if start >= r2:
                w, step1_done = w[:start], True
                if w.endswith("at") and len(w) - 2 >= r2:
                    w = w[:-2]

    if not step1_done:
        # Step 2a: verb suffixes beginning with y, removed only after u.
        step2a_done = False
        suf = _longest(w[rv:], STEP2A)
        if suf is not None:
            start = len(w) - len(suf)
            if w[:start].endswith("u"):
                w, step2a_done = w[:start], True
        if not step2a_done:
            # Step 2b: other verb suffixes.
            suf = _longest(w[rv:], STEP2B_GU + STEP2B_DELETE)
            if suf is not None:
                start = len(w) - len(suf)
                w = w[:start]
                if suf in STEP2B_GU and w.endswith("gu"):
                    w = w[:-1]

    # Step 3: residual suffix.
    suf = _longest(w[rv:], STEP3_DELETE + STEP3_GU)
    if suf is not None:
        start = len(w) - len(suf)
        w = w[:start]
        if suf in STEP3_GU and w.endswith("gu") and len(w) - 1 >= rv:
            w = w[:-1]

    return w.translate(ACUTE)
