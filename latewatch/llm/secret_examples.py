"""Generate synthetic labelled findings to train the secret detector when no reviewed findings are available.

Random strings in public credential formats, along with hard negatives, are embedded in prose from sampled
documents or between lines of source code. They go through the same candidate extraction as real text.
None of them is a real secret.
"""

import base64
import random
import string
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.learning import ProseSampler, sample_prose
from latewatch.llm.secret_patterns import candidates
from latewatch.llm.secret_scan import extract_context
from latewatch.llm.tasks import apply_kernel
from latewatch.sources.scratch import materialize

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"

# Published access key formats: prefix, alphabet and number of random characters.
KEY_FORMATS = (
    ("ghp_", ALPHANUMERIC, 36),
    ("gho_", ALPHANUMERIC, 36),
    ("github_pat_", ALPHANUMERIC, 60),
    ("glpat-", URL_SAFE, 20),
    ("sk_live_", ALPHANUMERIC, 24),
    ("rk_live_", ALPHANUMERIC, 24),
    ("sk-", ALPHANUMERIC, 48),
    ("AIza", URL_SAFE, 35),
    ("xoxb-", URL_SAFE, 44),
    ("npm_", ALPHANUMERIC, 36),
    ("hf_", string.ascii_letters, 34),
    ("SG.", URL_SAFE, 66),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("eyJhbGciOiJIUzI1NiJ9.eyJ", URL_SAFE, 80),
)

# Alphabets for unprefixed, variable-length keys.
KEY_ALPHABETS = (
    ALPHANUMERIC,
    BASE64,
    URL_SAFE,
    string.ascii_lowercase + string.digits,
    HEX.upper(),
)

# Config keys that typically hold secrets, and keys that don't.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "db_pass",
    "passphrase",
    "secret",
    "secret_key",
    "client_secret",
    "token",
    "auth",
    "api_key",
    "api-key",
    "access_key",
    "private_key",
    "signing_key",
    "credentials",
    "key",
)
NON_SECRET_NAMES = (
    "id",
    "request_id",
    "name",
    "user",
    "host",
    "path",
    "url",
    "file",
    "version",
    "date",
    "order",
    "build",
    "etag",
    "commit",
    "checksum",
    "color",
    "class",
    "type",
    "title",
    "email",
    "phone",
    "isbn",
    "page",
    "note",
    "source",
)

# Common words in identifiers, paths and URLs.
IDENTIFIER_WORDS = """
    get set new add read write open close load save find parse check build query update remove object value index
    list array buffer stream string number context config service manager handler worker client server session
    request response message error exception default public static base module package project window view item
    data json xml http sql io max min size count block queue job lookup mapping type format proxy wrapper zone
""".split()

# Templates for key-value assignments and for standalone credentials.
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    "{}:{}",
    '{} = "{}"',
    "{} = '{}'",
    "{}='{}'",
    '{}="{}")',
    '"{}": "{}",',
    "'{}' => '{}',",
    "export {}={}",
    "--{}={}",
    '{} := "{}";',
)
KEY_TEMPLATES = (
    "{}",
    "{}",
    '"{}"',
    "Authorization: Bearer {}",
    "-----BEGIN PRIVATE KEY-----\n{}\n",
)
PLACEHOLDERS = (
    "${{{}}}",
    "YOUR_{}_HERE",
    "os.environ.{}",
    "{{{{{}}}}}",
    "xxxxxxxxxxxxxxxx",
    "********",
    "$ENV_{}",
)

# Source code line templates, with up to three identifiers each.
STATEMENT_TEMPLATES = (
    "{}({})",
    "{}({}, {})",
    "{} = {}",
    "{} = {}({})",
    "{}={},",
    "class {}({}):",
    "def {}(self, {}):",
    "import {}",
    "@{}",
    'raise {}("{}")',
    "return {}",
    "if {} is {}: pass",
    "for {} in {}:",
    "'{}': {},",
    "const {} = new {}();",
    "{} = {}[{}]",
    "{} = [{}, {}]",
    "{} = ({}, {})",
    "{} = {{{}: {}}}",
    "{} = {}[1:-1]",
    "{}({}={})",
    "{} = {}(*{})",
    "def {}({}=None):",
    "def {}({}=False):",
    "def {}({}: {}):",
    "if {} == {}:",
    "{} = '{}'",
    '{} = "{}"',
    "{} = '%s.%s' % ({}, {})",
    '{} = f"{{{}!r}}: {{{}}}"',
    "{} = '<{}>'",
    "{} += len({})",
    "{} = {}().{}()",
    "{} = {}('{}')",
    "{} = {}[0]",
    "see :func:`{}`.",
    ":class:`{}`",
    ":param {}: {}",
    "{}::{}({})",
)

# Regex and format string fragments, which resemble passwords because they are dense in special characters.
PATTERN_PARTS = (
    "^",
    "$",
    r"\d+",
    r"\s*",
    r"\w+",
    r"\.",
    "[a-z]+",
    "[0-9]{2}",
    "(.*)",
    "(?:",
    ")?",
    "|",
    "%s",
    "%d",
    "%r",
    "%(name)s",
    r"\n",
    "{}",
    "{0}",
    "-",
    ":",
    ", ",
    "%Y-%m-%d",
    "%H:%M",
)

# Leetspeak substitutions commonly used in passwords.
LEET_SUBSTITUTIONS = {"a": "@4", "e": "3", "i": "1!", "o": "0", "s": "$5", "t": "7"}

# Card and account numbers, IP and MAC addresses, timestamps, versions and phone numbers. A 9 stands for any digit.
NUMBER_FORMATS = (
    "9999999999999999",
    "9999-9999-9999-9999",
    "DE99999999999999999999",
    "999.999.999.999.",
    "9999-99-99T99:99:99.999999Z",
    "v9.99.9-rc9+build999",
    "+9-999-999-9999",
    "9999:db9:99a9::9f9e",
    "9a:99:c9:99:9e:f9",
)

LABELLED_FINDINGS_SCHEMA = "findings array<struct<kind string, before string, value string, after string, is_secret boolean>>"

_COMMON_LETTERS = "".join(IDENTIFIER_WORDS)
_PASSAGES_PER_ROW = 100

# Marks the start and end of the secret while a passage is being generated.
_MARKER = "\0"


class _ExampleGenerator:
    """Generates synthetic secrets and hard negatives from a single random number generator."""

    def __init__(self, prose_sampler: ProseSampler, rng: random.Random) -> None:
        self._prose, self._rng = prose_sampler, rng

    def _random(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self._rng.choices(
                alphabet, k=self._rng.randint(min_length, max_length or min_length)
            )
        )

    def _digits(self, pattern: str) -> str:
        return "".join(
            self._rng.choice(string.digits) if char == "9" else char for char in pattern
        )

    def _word(self) -> str:
        """Return a corpus word, a common identifier word, or random letters simulating an out-of-vocabulary word."""
        corpus_word = "".join(
            letter
            for letter in self._prose.words(self._rng, 1, 1).lower()
            if "a" <= letter <= "z"
        )
        oov_word = self._random(_COMMON_LETTERS, 3, 10)
        return self._rng.choice(
            [corpus_word or oov_word, self._rng.choice(IDENTIFIER_WORDS), oov_word]
        )

    def _joined(self, separator: str, transform: Callable[[str], str] = str) -> str:
        return separator.join(
            transform(self._word()) for _ in range(self._rng.randint(2, 5))
        )

    def _identifier(self) -> str:
        choice = self._rng.choice

        def maybe_append_digits(word: str) -> str:
            return word + self._digits(choice([""] * 10 + ["9", "99"]))

        def generate_name() -> str:
            snake = self._joined("_", maybe_append_digits)
            camel = self._joined(
                "",
                lambda word: maybe_append_digits(
                    choice([word.title()] * 4 + [word[:4].upper()])
                ),
            )
            word = self._word()
            public_names = [
                snake,
                snake,
                snake.upper(),
                camel,
                camel,
                word,
                word,
                word.title(),
                word.upper(),
            ]
            return choice([*public_names, f"_{snake}", f"_{camel}", f"__{word}__"])

        return (
            choice(["", "", "", "self.", f"{self._word()}.", f"{generate_name()}."])
            + generate_name()
        )

    def _statement(self) -> str:
        template = self._rng.choice(STATEMENT_TEMPLATES)
        return template.format(
            *(self._identifier() for _ in range(template.count("{}")))
        )

    def _surroundings(self) -> tuple[str, str]:
        """Generate the left and right context for an example: usually prose, otherwise source code."""
        rng = self._rng
        if rng.random() < 0.35:
            indent = "\n" + "    " * rng.randrange(5)
            return self._statement() + indent, indent + self._statement()
        before = self._prose.words(rng, 0, 8) + rng.choice("   \n")
        return before, rng.choice([" ", " ", "\n", ". ", ", "]) + self._prose.words(
            rng, 0, 4
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        name = self._rng.choice(["", "", self._word() + "_"]) + self._rng.choice(names)
        return self._rng.choice(ASSIGNMENT_TEMPLATES).format(
            self._rng.choice([name, name, name.upper(), name.title()]), value
        )

    def _key(self) -> str:
        if self._rng.random() < 0.35:
            return self._random(self._rng.choice(KEY_ALPHABETS), 20, 64)
        prefix, alphabet, length = self._rng.choice(KEY_FORMATS)
        return prefix + self._random(alphabet, length)

    def _password(self) -> str:
        choice = self._rng.choice
        words = (
            self._word().title()
            + choice(["", "", choice(string.punctuation)])
            + self._word()
        )
        leet_words = "".join(
            choice(2 * letter + 2 * LEET_SUBSTITUTIONS.get(letter, ""))
            for letter in words
        )
        suffixes = self._random(string.digits, 1, 4), self._random(
            choice(["!#$%*@?", string.punctuation]), 0, 2
        )
        human_password = choice([words, leet_words]) + "".join(
            self._rng.sample(suffixes, 2)
        )
        random_password = self._random(
            ALPHANUMERIC + choice(["", "!@#$%^&*()", string.punctuation]), 8, 26
        )
        return choice([human_password, random_password, random_password])

    def _pattern(self) -> str:
        return "".join(self._rng.choices(PATTERN_PARTS, k=self._rng.randint(3, 7)))

    def _code(self) -> str:
        """Generate an ambiguous value that can only be classified by the name it is assigned to."""
        return self._random(
            self._rng.choice(
                [HEX, HEX, HEX.upper(), string.ascii_lowercase + string.digits]
            ),
            8,
            23,
        )

    def secret(self) -> str:
        choice = self._rng.choice

        def add_markers(value: str) -> str:
            return _MARKER + value + _MARKER

        def generate_basic_auth() -> str:
            return base64.b64encode(
                f"{self._word()}:{self._password()}".encode()
            ).decode()

        def generate_url_prefix() -> str:
            return f"{choice(['postgres', 'redis', 'https'])}://{self._word()}:{add_markers(self._password())}@"

        def generate_connection_prefix() -> str:
            name = choice([str, str.title])(choice(SECRET_NAMES))
            return f"{choice(NON_SECRET_NAMES)}={self._word()}{choice(';&,')}{name}="

        return choice(
            [
                *[lambda: choice(KEY_TEMPLATES).format(add_markers(self._key()))] * 3,
                lambda: self._assigned(SECRET_NAMES, add_markers(self._key())),
                *[lambda: self._assigned(SECRET_NAMES, add_markers(self._password()))]
                * 4,
                *[lambda: self._assigned(SECRET_NAMES, add_markers(self._code()))] * 3,
                lambda: generate_url_prefix() + self._joined("."),
                lambda: generate_connection_prefix()
                + add_markers(self._password())
                + choice(["", ";"]),
                lambda: "Authorization: Basic " + add_markers(generate_basic_auth()),
            ]
        )()

    def _look_alike(self) -> str:
        choice = self._rng.choice
        return choice(
            [
                lambda: str(uuid.UUID(int=self._rng.getrandbits(128))),
                lambda: self._random(string.digits, 8, 22),
                lambda: self._digits(choice(NUMBER_FORMATS)),
                lambda: self._digits(choice(NUMBER_FORMATS)),
                lambda: self._joined(choice("/._-"))
                + self._digits(choice(["", ".html", "_v9.txt", "-9999", ".99"])),
                lambda: choice(["", "", self._word(), self._word() + "."])
                + self._joined("", str.title),
                lambda: choice(["", "", "_", self._word() + "."])
                + self._joined("_", choice([str, str, str.upper])),
                lambda: self._joined(choice(["", *"-."]), choice([str, str.title]))
                + self._digits(choice(["", "99"])),
                lambda: f"https://{self._word()}.example.org/{self._joined('/')}"
                + self._digits(choice(["", "/9999"])),
                lambda: f"{self._joined('.')}{self._digits('.99@mail9')}.example.com",
            ]
        )()

    def harmless(self) -> str:
        choice = self._rng.choice
        return choice(
            [
                *[self._look_alike] * 4,
                *[self._statement] * 6,
                lambda: self._assigned(IDENTIFIER_WORDS, self._pattern()),
                lambda: f"{self._word()} = {choice(['r', 're.compile(r', '_('])}'{self._pattern()}'",
                lambda: f'{self._word()}{choice([": ", " = ", "="])}"{self._prose.words(self._rng, 1, 12)}"',
                lambda: f"{self._word()}: {self._prose.words(self._rng, 1, 3)}",
                lambda: choice(";&,").join(
                    f"{choice(NON_SECRET_NAMES)}={self._word()}" for _ in range(3)
                ),
                lambda: f"{choice(SECRET_NAMES)} = {self._identifier()}{choice('([')}{self._word()}",
                lambda: self._assigned(IDENTIFIER_WORDS, self._look_alike()),
                lambda: self._assigned(NON_SECRET_NAMES, self._look_alike()),
                lambda: self._assigned(NON_SECRET_NAMES, self._code()),
                lambda: self._assigned(NON_SECRET_NAMES, self._code()),
                lambda: self._assigned(
                    SECRET_NAMES,
                    choice(PLACEHOLDERS).format(self._joined("_", str.upper)),
                ),
                lambda: f"{self._word()}: {choice([str, str.title, str.upper])(self._word() + self._word())}",
            ]
        )()

    def findings(self) -> Iterator[tuple]:
        """Generate one passage and yield its labelled candidates."""
        before, after = self._surroundings()
        prefix, secret, suffix = (
            self.secret().split(_MARKER)
            if self._rng.random() < 0.4
            else (self.harmless(), "", "")
        )
        text = before + prefix + secret + suffix + after
        secret_start = len(before + prefix)
        for span in candidates(text):
            if len(before) <= span.start < len(text) - len(after):
                overlap = min(span.end, secret_start + len(secret)) - max(
                    span.start, secret_start
                )
                # Skip partial overlaps covering less than half the secret: they are neither positives nor negatives.
                if not 0 < overlap < len(secret) / 2:
                    yield span.kind, *extract_context(text, span), overlap > 0


def generate_synthetic_findings(
    docs: DataFrame,
    n_passages: int = 22_000,
    column: str = "text",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate training data for `fit_secret_detector` from `n_passages` passages built with words from `docs`."""
    prose_sampler = sample_prose(docs, "doc_id", column, seed=seed)

    def generate_batch(row_ids: Sequence[str]) -> list[list[list[tuple]]]:
        generators = (
            _ExampleGenerator(prose_sampler, random.Random(f"{seed}:{row_id}"))
            for row_id in row_ids
        )
        return [
            [
                [
                    finding
                    for _ in range(_PASSAGES_PER_ROW)
                    for finding in generator.findings()
                ]
                for generator in generators
            ]
        ]

    ids_df = docs.sparkSession.range(-(-n_passages // _PASSAGES_PER_ROW))
    return materialize(
        apply_kernel(
            ids_df, generate_batch, LABELLED_FINDINGS_SCHEMA, F.col("id").cast("string")
        ).select(F.inline("findings"))
    )
