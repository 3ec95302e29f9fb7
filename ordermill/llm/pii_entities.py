"""PII definitions: detection patterns, plus the name lists and alphabets used to generate surrogates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Script:
    """A writing system: its Unicode name, common given names, and letters to build surrogates from."""

    name: str
    female: str
    male: str
    consonants: str
    vowels: str

    @property
    def pattern(self) -> str:
        """Regex matching a single character of this script."""
        return rf"\p{{Is{self.name}}}"


# Given names that are also common words, such as Mark, Will or Rose, are excluded.
SCRIPTS = (
    Script(
        "Latin",
        female="""Alice Amanda Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
            Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret
            Maria Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sophie Susan Ursula""",
        male="""Ahmed Alejandro Andreas Andrew Anthony Antoine Bob Brian Carlos Charles Christopher Daniel David Diego
            Edward George Hans Henry Jacques James Javier Jean John Joseph Juan Kevin Klaus Luis Lukas Matthew Michael
            Miguel Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""",
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
    ),
    Script(
        "Cyrillic",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
        consonants="бвгдзклмнпрстфхш",
        vowels="аеиоу",
    ),
    Script(
        "Greek",
        female="Αγγελική Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αεηιο",
    ),
)
GIVEN_NAMES = tuple(
    tuple(names.split()) for script in SCRIPTS for names in (script.female, script.male)
)

# Gendered surname suffixes, which are preserved in surrogates.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ου ος ης ας".split()
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora".split()

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# Scripts without spaces put numbers directly next to letters, so only adjacent ASCII characters prevent a match.
_NUMBER_START = r"(?<![A-Za-z0-9])(?<![0-9][.-])"
_NUMBER_END = r"(?![A-Za-z0-9]|[.-][0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_CHAR = r"[\p{Ll}\p{Lu}\p{N}._%+-]"
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}\.){1,8}[\p{Ll}\p{Lu}]{2,24}"
_TITLE = "(?:" + "|".join(TITLES) + ")"
_NAME = rf"(?!{_TITLE}{_END})(?:\p{{Lu}}['’]|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}"

# (lookbehind, pattern, lookahead) for each entity type that can be detected by its format.
_ENTITY_PATTERNS = {
    "email": (f"(?<!{_EMAIL_LOCAL_CHAR})", f"{_EMAIL_LOCAL_CHAR}++@{_DOMAIN}", ""),
    "ipv4": (
        r"(?<![A-Za-z0-9])(?<![0-9]\.)",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        r"(?![A-Za-z0-9]|\.[0-9])",
    ),
    "ipv6": (
        "(?<![A-Za-z0-9:])",
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})",
        "(?![A-Za-z0-9])",
    ),
    "national_id": (_NUMBER_START, "[0-9]{3}-[0-9]{2}-[0-9]{4}", _NUMBER_END),
    "card": (
        _NUMBER_START,
        "[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}",
        _NUMBER_END,
    ),
    "iban": (
        _NUMBER_START,
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?",
        _NUMBER_END,
    ),
    "phone": (
        _NUMBER_START,
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){6,11}",
        _NUMBER_END,
    ),
}
# Secrets: access keys with well-known prefixes, long quoted hex strings, and any long value that contains
# a digit and is assigned to a name such as "token" or "password".
KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|sk-"
_SECRET_NAME = "(?i:token|secret|password|passwd|key)"
_SECRET_PATTERNS = (
    rf"(?<![A-Za-z0-9_-])(?:{KEY_PREFIX})(?=[A-Za-z_-]*+[0-9]|[A-Z]{{16}})[A-Za-z0-9_-]{{16,}}+",
    r"""(?<=["'])[0-9A-Fa-f]{32,}+(?=["'])""",
    rf"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?<={_SECRET_NAME}["']? ?[=:] ?["']?)[A-Za-z0-9+/_-]{{12,}}+""",
)

_ANY_ENTITY_PATTERN = "|".join(
    [
        *(
            f"{lookbehind}(?:{pattern}){lookahead}"
            for lookbehind, pattern, lookahead in _ENTITY_PATTERNS.values()
        ),
        *_SECRET_PATTERNS,
    ]
)
_ANY_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES for name in names)

# Both patterns start with a cheap lookahead that rejects nearly every position in ordinary prose. A structured
# entity starts a word with a digit, "@" or ":" near its beginning, and a name has two capitalised words.
STRUCTURED_ENTITY_PATTERN = (
    rf"(?<![a-zA-Z0-9])(?=[A-\u1FFF!-/]{{0,64}}+[0-@]|A[KS]IA)(?:{_ANY_ENTITY_PATTERN})"
)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -]\p{{Lu}}){_START}(?:{_TITLE}\.? |(?=(?:{_ANY_GIVEN_NAME})[ -]{_NAME}))"
    # The possessive quantifier avoids a stack overflow in Java's regex engine on long runs of names.
    rf"({_NAME}{_END}(?:[ -]{_NAME}{_END})*+)"
)


def extract_person_names(text: Column) -> Column:
    """Return the distinct words of person names that follow a title or start with a known given name."""
    full_names = F.regexp_extract_all(text, F.lit(_PERSON), 1)
    return F.array_distinct(
        F.regexp_extract_all(F.array_join(full_names, " "), F.lit("[^ -]+"), 0)
    )


def build_entity_pattern(names: Column) -> Column:
    """Build a regex matching structured entities and any of ``names``, including standalone mentions."""
    pattern = F.concat(
        F.lit(f"{STRUCTURED_ENTITY_PATTERN}|{_START}(?:"),
        F.array_join(names, "|"),
        F.lit(f"){_END}"),
    )
    return F.when(F.size(names) > 0, pattern).otherwise(STRUCTURED_ENTITY_PATTERN)


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention matched by the ``build_entity_pattern`` regex."""
    patterns = {kind: pattern for kind, (_, pattern, _) in _ENTITY_PATTERNS.items()} | {
        "given_name": _ANY_GIVEN_NAME,
        "surname": _NAME,
    }
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in patterns.items()
        ),
        F.lit("secret"),
    )
