"""Generate labelled tagger examples by injecting secrets and hard negatives into corpus text.

Real secrets cannot be collected for training, so random ones are generated in providers' published
formats. Hard negatives look similar but are harmless: ids, dates, addresses and config values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa

from tillstone.llm.secret_scan.patterns import find_pattern_spans
from tillstone.llm.secret_scan.tagger import Example

# In a template, <alphabet:min:max> expands to min-max random characters, <word> to a random word.
_ALPHABETS = {
    "alnum": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url": ascii_letters + digits + "-_",
    "typed": ascii_letters + digits + "!#$%&*@",
    "upper": ascii_uppercase + digits,
    "lower": ascii_lowercase + digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": digits,
}
# Keys that are recognisable without context.
_OBVIOUS_SECRET_TEMPLATES = [
    "ghp_<alnum:36:36>",
    "gho_<alnum:36:36>",
    "glpat-<alnum:20:20>",
    "npm_<alnum:36:36>",
    "hf_<alnum:34:34>",
    "sk-<alnum:32:48>",
    "sk_live_<alnum:24:32>",
    "xoxb-<digit:11:13>-<alnum:24:24>",
    "AIza<url:35:35>",
    "AKIA<upper:16:16>",
    "ASIA<upper:16:16>",
    "eyJ<alnum:17:33>.eyJ<alnum:30:80>.<url:43:43>",
    "<hex:32:64>",
    "<HEX:32:64>",
    "<alnum:28:64>",
]
# Values that can only be identified as secrets from context.
_GENERIC_SECRET_TEMPLATES = [
    "<alnum:8:24>",
    "<lower:10:32>",
    "<typed:10:18>",
    "<base64:40:40>",
    "<base64:22:43>=",
    "<url:20:43>",
    "<word><digit:1:4>",
    "<Word><digit:2:4>!",
    "<Word><Word><digit:1:3>",
]
_NON_SECRET_TEMPLATES = [
    "<word>",
    "<Word>",
    "<word><Word><Word>",
    "<word>_<word>",
    "<word><digit:1:4>",
    "<digit:1:6>",
    "<digit:9:19>",
    "<digit:1:2>.<digit:1:2>",
    "v<digit:1:1>.<digit:1:2>.<digit:1:2>",
    "<digit:4:4>-<digit:2:2>-<digit:2:2>",
    "<digit:1:3>.<digit:1:3>.<digit:1:3>.<digit:1:3>",
    "+<digit:1:2> (<digit:3:3>) <digit:3:3>-<digit:4:4>",
    "<word>.<digit:1:3>@<word><digit:0:1>.example.com",
    "https://<word>.example.org/<word>/<digit:2:6>",
    "/usr/<word>/<word><digit:0:2>.txt",
    "<hex:8:8>-<hex:4:4>-<hex:4:4>-<hex:4:4>-<hex:12:12>",
    "<hex:7:10>",
    "#<hex:6:6>",
    "<upper:2:5>-<digit:2:6>",
    "<word>!!",
    "**<word>**",
    "<word>$$ <word>%% <word>&& <word>##",
    "true",
]
_SECRET_NAMES = (
    """password passwd pwd pass passphrase secret token api_key apikey api-key auth
    auth_token access_token access_key secret_key private_key client_secret db_password credential
    credentials accessToken clientSecret passwort contraseña""".split()
)
_NON_SECRET_NAMES = """user username name host port url path id user_id client_id request_id version date
    email phone timeout color commit sort_key model region title token_count max_tokens
    password_length""".split()
_CONFIG_TEMPLATES = [
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    '"{name}": "{value}",',
    "'{name}' => '{value}',",
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "https://example.com/v1?{name}={value}&page=2",
]
_SECRET_PHRASES = [
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "the {name} is {value}",
    "my {name} is {value}.",
    "postgres://admin:{value}@db.example.com/main",
]
_NON_SECRET_PHRASES = [
    "the {name} is {word}",
    "reset your {name} {word}",
    "a {name}, {word}",
    "{name} = os.environ[{word}]",
    '{name} = "[SECRET]"',
    "{name}: ********",
    "the bearer of {word}",
]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples from text passages, skipping any that match a secret pattern."""
    rng = Random(seed)
    pattern_spans = find_pattern_spans(pa.array(passages, pa.string()))
    clean_passages = [
        text.split(" ") for text, spans in zip(passages, pattern_spans) if not spans
    ]
    backgrounds = clean_passages or [_NON_SECRET_NAMES]
    words = [
        word.lower() for text in backgrounds for word in text if word.isalpha()
    ] or ["word"]
    return [
        _generate_example(rng.choice(backgrounds), words, rng) for _ in range(count)
    ]


def _generate_example(background: list[str], words: list[str], rng: Random) -> Example:
    """Generate prose with a few injected fragments, or a config file made mostly of fragments."""
    is_prose = rng.random() < 0.6
    separator = " " if is_prose else "\n"
    text, secret_spans = "", []
    for _ in range(rng.randint(1, 2 if is_prose else 5)):
        start = rng.randrange(len(background))
        filler = background[start : start + rng.randint(0, 40 if is_prose else 1)]
        prefix, secret, suffix = _fragment(words, rng)
        text += " ".join(filler) + separator + prefix
        if secret:
            secret_spans.append((len(text), len(text) + len(secret)))
        text += secret + suffix + separator
    return Example(
        text + " ".join(background[: rng.randint(0, 20) * is_prose]), secret_spans
    )


def _fragment(words: list[str], rng: Random) -> tuple[str, str, str]:
    """Generate a ``(prefix, secret, suffix)`` tuple. The secret is empty for hard negatives."""
    secret_templates = rng.choice(
        [
            _OBVIOUS_SECRET_TEMPLATES,
            _GENERIC_SECRET_TEMPLATES,
            _GENERIC_SECRET_TEMPLATES,
        ]
    )
    context_templates, names, value_templates = rng.choice(
        [
            (_CONFIG_TEMPLATES, _SECRET_NAMES, secret_templates),
            (_CONFIG_TEMPLATES, _SECRET_NAMES, secret_templates),
            (_SECRET_PHRASES, _SECRET_NAMES, secret_templates),
            (
                ["{value}", "{value}.", '"{value}"'],
                _NON_SECRET_NAMES,
                _OBVIOUS_SECRET_TEMPLATES,
            ),
            (_CONFIG_TEMPLATES, _NON_SECRET_NAMES, _NON_SECRET_TEMPLATES),
            (_CONFIG_TEMPLATES, words, _NON_SECRET_TEMPLATES),
            (_NON_SECRET_PHRASES, _SECRET_NAMES, _NON_SECRET_TEMPLATES),
            (
                ["{value}", "{value}.", "({value})"],
                _NON_SECRET_NAMES,
                _NON_SECRET_TEMPLATES,
            ),
            (
                ["{value}", "the {name} is {value}"],
                _NON_SECRET_NAMES,
                _NON_SECRET_TEMPLATES,
            ),
        ]
    )
    name = rng.choice([str, str, str.upper, str.title])(rng.choice(names))
    context = rng.choice(context_templates).format(
        name=name, word=rng.choice(words), value="\0"
    )
    prefix, placeholder, suffix = context.partition("\0")
    value = (
        _fill_template(rng.choice(value_templates), words, rng) if placeholder else ""
    )
    return (
        (prefix + value, "", suffix)
        if value_templates is _NON_SECRET_TEMPLATES
        else (prefix, value, suffix)
    )


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, *length_range = match[1].split(":")
        if length_range:
            return "".join(
                rng.choices(_ALPHABETS[name], k=rng.randint(*map(int, length_range)))
            )
        word = rng.choice(words)
        return word.title() if name.istitle() else word

    return re.sub(r"<([\w:]+)>", expand_placeholder, template)
