"""Labelled training examples for the secret tagger. All credentials are randomly generated.

Real secrets are too rare and too sensitive to be the only training data, so corpus excerpts are
augmented with synthetic credentials in common formats and contexts, along with hard negatives.
"""

from __future__ import annotations

import random
import re
import string

# In a template, <x8-12> expands to 8 to 12 characters of alphabet x, and «...» marks the secret.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "m": string.ascii_lowercase + string.digits * 2,
    "M": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "d": string.digits,
    "l": string.ascii_lowercase,
    "L": string.ascii_uppercase,
    "s": "!#$%&*@",
}
_KNOWN_SECRET_TEMPLATES = (
    *("ghp_<a36>", "gho_<a36>", "ghs_<a36>", "github_pat_<a22>_<a59>", "glpat-<a20>"),
    *(
        "xoxb-<d11>-<d12>-<a24>",
        "xoxp-<d11>-<d12>-<a32>",
        "sk_live_<a24>",
        "rk_test_<a24>",
    ),
    *(
        "sk-<a32-48>",
        "npm_<a36>",
        "pypi-<u50>",
        "hf_<a34>",
        "AIza<u34><a1>",
        "<a2><b36><a2>",
    ),
    *("eyJ<a20-33>.eyJ<a30-70>.<u42><a1>", "<a28-48>", "<L4><M7><d1><M8>", "<H32-64>"),
)
_SECRET_VALUE_TEMPLATES = (
    *("<a10-32>", "<m10-24>", "<h16-40>"),
    *("<L1><l4-8><d1-4>", "<a4-8><s1><a4-8>", "<l5-9><d2-4>"),
)
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "pass",
        "passphrase",
        "db_password",
        "secret",
        "client_secret",
    ),
    *(
        "secret_key",
        "token",
        "auth_token",
        "access_token",
        "api_key",
        "api-key",
        "apikey",
        "auth",
    ),
    *(
        "access_key",
        "private_key",
        "session_key",
        "credential",
        "credentials",
        "signature",
    ),
)
_NON_SECRET_NAMES = (
    "id",
    "user",
    "name",
    "host",
    "version",
    "path",
    "file",
    "<l3-9>",
    "<l4>_<l5>",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "--{} {}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer «<a20-40>»",
    "Authorization: Basic «<a18-38>»==",
    "<l5-8>://<l3-8>:«<a8-20>»@<l3-8>.example.com/<l4>",
    "the password is «<a4-6><d1><a4-8>»",
    "-----BEGIN <L3> PRIVATE KEY-----\n«<a1><b63>\n<b64>\n<b20-40><a1>»\n-----END PRIVATE KEY-----",
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "<h8>-<h4>-<h4>-<h4>-<h12>",
        "commit <h7-12>",
        "v<d1>.<d1-2>.<d1-2>",
        "<d6-19>",
        "#<h6>",
    ),
    *(
        "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
        "+<d1> (<d3>) <d3>-<d4>",
    ),
    *(
        "<l3-9>.<d2>@<l4><d1>.example.com",
        "https://www.example.com/<l3-9>/<d1-5>?page=<d1>",
    ),
    *("<l3-6><L1><l3-7><L1><l3-7>", "<L1><l3-8>" * 4, "<L4-20>", "<l12-30>"),
    *(
        "/<l3>/<l3-8>/<l3-8>_<d1-4>.<l3>",
        "<L3-6>_<L3-8>",
        "<l2-6><d1-3>",
        "<L1-3><d2-4>",
        "<d1-4>",
    ),
)
_PROSE_TEMPLATES = (
    *(
        "the password is <l3-9> and",
        "a secret <l3-9>",
        "token of <l3-9>",
        "the key to <l2-9>",
    ),
    *(
        "private <l3-9>",
        "basic <l3-9>",
        "bearer of <l3-9>",
        "pass the test",
        "live access to",
    ),
    *(
        "token = <l3-8>(<l3-8>)",
        "password = None",
        "self.secret = secret",
        "key=<l2-6>.<l3-6>",
    ),
    "class {0}{0}({0}{0}{0}{0}):".format("<L1><l2-9>"),
)
_FILLER_TEMPLATE = " ".join(["<l1-9>"] * 6)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


def generate_labelled_example(
    excerpt: str | None, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Inject synthetic strings into an excerpt or filler, and return the text and secret spans."""
    words = (
        _expand_template(_FILLER_TEMPLATE, rng)
        if excerpt is None
        else re.sub("[«»]", '"', excerpt)
    ).split(" ")
    if rng.random() < 0.25:
        words = []
    for _ in range(rng.randint(1, 4)):
        template = (
            _sample_secret_template(rng)
            if rng.random() < 0.4
            else _sample_non_secret_template(rng)
        )
        words.insert(rng.randint(0, len(words)), _expand_template(template, rng))
    marked_text = rng.choice("\n " if len(words) < 5 else " ").join(words)
    secrets = enumerate(re.finditer("«[^»]*»", marked_text))
    spans = [(match.start() - 2 * n, match.end() - 2 * n - 2) for n, match in secrets]
    return re.sub("[«»]", "", marked_text), spans


def _sample_secret_template(rng: random.Random) -> str:
    random_value = rng.random()
    if random_value < 0.3:
        return f"«{rng.choice(_KNOWN_SECRET_TEMPLATES)}»"
    if random_value < 0.5:
        return rng.choice(_SECRET_CONTEXT_TEMPLATES)
    return _sample_assignment(
        _SECRET_NAMES,
        f"«{rng.choice(rng.choice([_SECRET_VALUE_TEMPLATES, _KNOWN_SECRET_TEMPLATES]))}»",
        rng,
    )


def _sample_non_secret_template(rng: random.Random) -> str:
    if rng.random() < 0.6:
        return rng.choice(_HARD_NEGATIVE_TEMPLATES + _PROSE_TEMPLATES)
    return _sample_assignment(
        _NON_SECRET_NAMES, rng.choice(("<l3-9>", *_HARD_NEGATIVE_TEMPLATES)), rng
    )


def _sample_assignment(names: tuple[str, ...], value: str, rng: random.Random) -> str:
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(
        _expand_template(rng.choice(names), rng)
    )
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(name, value)


def _expand_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)
