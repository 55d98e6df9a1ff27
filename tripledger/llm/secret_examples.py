"""Invented findings that show the secret scan's forest what a collection may lack.

Most collections hold few kinds of secrets. These examples put random strings,
passwords, placeholders, paths, numbers and checksums in many contexts, so that
the forest judges a string by its make-up and not by one context. All strings
are drawn at random from a fixed seed; none is a real credential.
"""

from __future__ import annotations

import random
import string

WORDS = (
    "your my the token key secret password goes here example change insert value user admin test demo default sample placeholder enter some new old "
    "database server config production service account name file path house river summer window market letter garden report index module library "
    "document version release internal public message handler request response session storage update number people system computer network hunter "
    "dragon monkey sunshine football welcome master shadow flower coffee orange winter silver tiger purple cookie"
).split()
ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase + string.digits, *[string.ascii_letters + string.digits] * 3, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-"]
ASSIGNED = [('token = "', '"'), ("api_key: ", "\n"), ('"secret": "', '",'), ("password = '", "'"), ("pwd: ", " "), ("PASSWORD=", "\n"), ("passwd: '", "'"), ('"password": "', '"}')]
SPOKEN = [("Authorization: Bearer ", "\n"), ("the password is ", " and"), ("use the access key ", " for"), ("--token ", " --verbose"), ("log in with the secret ", ".")]
PLAIN = [("we went there and ", " was"), ("see also ", "."), ("", " "), ("value: ", "\n"), ('name = "', '"')]
IN_URL = [("postgres://admin:", "@db.example.org"), ("connect to https://user:", "@example.com/x")]
CHECKSUM = [("commit ", "\n"), ("sha256:", " "), ("md5 checksum ", "."), ("revision ", " of")]


def _random_string(r: random.Random) -> str:
    made = "".join(r.choices(r.choice(ALPHABETS), k=r.choice([16, 20, 24, 32, 36, 40, 43, 64])))
    return r.choice(["", "", "", "sk_live_", "key-", "pat_", "npm_"]) + made


def _password(r: random.Random) -> str:
    word = r.choice([w for w in WORDS if len(w) > 4])
    word = r.choice([word, word.title(), word.translate(str.maketrans("aeios", "4310$"))])
    mark = r.choice(["", "!", "?", "#", "$", "&", "*", "@"])
    return r.choice([
        f"{word}{r.randint(1, 2030)}{mark}", f"{word}{mark}{r.randint(1, 99)}", f"{r.choice(WORDS).title()}{mark}{word}{r.randint(1, 99)}",
        "".join(r.choices(string.ascii_letters + string.digits + "!#$%&*+-.?@^_~", k=r.randint(8, 16))),
    ])


def _placeholder(r: random.Random) -> str:
    words = r.choices(WORDS, k=r.randint(2, 5))
    joined = r.choice(["-", "_", "-", "_", "."]).join(words)
    return r.choice([
        joined, f"{joined}-{r.randint(1990, 2030)}", joined.upper(), words[0] + "".join(w.title() for w in words[1:]), f"<{joined}>", f"${{{joined.upper()}}}",
        r.choice("xX*.0-") * r.randint(4, 40), r.choice(WORDS), f"{words[0]}.{words[1]}(", str(r.randint(1, 99_999)),
    ])


def _harmless(r: random.Random) -> str:
    words = r.choices(WORDS, k=r.randint(3, 6))
    return r.choice([
        "/".join(words), f"/{'/'.join(words)}-{r.randint(1, 99)}", "".join(words), "".join(w.title() for w in words), "_".join(words),
        str(r.randint(10**15, 10**19)), f"{r.randint(1990, 2030)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}-{r.choice(words)}-{r.choice(words)}", "-" * r.randint(16, 60),
    ])


def made_findings(per_kind: int = 400, seed: int = 1) -> list[dict]:
    """Findings (before, candidate, after, label); label 1 is a secret."""
    r = random.Random(seed)
    kinds = [
        (_random_string, ASSIGNED + SPOKEN * 2 + PLAIN + IN_URL, 1), (_password, ASSIGNED + SPOKEN[1:2] + IN_URL, 1),
        (_placeholder, ASSIGNED + SPOKEN, 0), (_harmless, PLAIN + ASSIGNED[:3] + SPOKEN, 0),
        (lambda r: "".join(r.choices(ALPHABETS[0], k=r.choice([32, 40, 64]))), CHECKSUM, 0),
    ]
    made = []
    for make, contexts, label in kinds:
        for _ in range(per_kind):
            before, after = r.choice(contexts)
            made.append({"before": before, "candidate": make(r), "after": after, "label": label})
    return made


def harmless_texts(per_kind: int = 200, seed: int = 2) -> list[str]:
    """Sentences with ids, links, file names, revisions and embedded data, none of which is a secret."""
    r = random.Random(seed)
    drawn = lambda alphabet, n: "".join(r.choices(alphabet, k=n))
    letters, hexadecimal = string.ascii_letters + string.digits, ALPHABETS[0]
    word = lambda: r.choice(WORDS)
    site = lambda: f"https://{r.choice(['www.', '', 'cdn.', 'img.', 'static.'])}{word()}{r.choice(['.com', '.org', '.example', '.net/v2'])}"
    uuid = lambda: "-".join(drawn(hexadecimal, n) for n in (8, 4, 4, 4, 12))
    kinds = [
        lambda: f"{r.choice(['request', 'Request id:', 'trace', 'order', 'session id', 'uuid =', 'id:', 'device', 'for'])} {uuid()}{r.choice(['', '.', ' failed', ', retrying'])}",
        lambda: f"{r.choice(['watch', 'see', 'from', 'at'])} {site()}/{r.choice(['watch?v=', 'embed/', 'v/', 'video/', 'p/', 'item?id=', 'd/'])}{drawn(letters + '_-', r.choice([11, 11, 16, 22, 33]))}{r.choice(['', ' now', '&t=42s', '/view'])}",
        lambda: f"{r.choice(['<img src=', 'background: url(', '![logo](', 'icon '])}data:image/{r.choice(['png', 'gif', 'jpeg', 'svg+xml'])};base64,{drawn(letters + '+/', r.choice([40, 80, 200, 600]))}{r.choice(['', '=', '=='])}{r.choice([')', ' ', '>'])}",
        lambda: f"{r.choice(['photo', 'src=', 'image at', ''])} {site()}/{r.choice(['images/', 'media/', 'uploads/2021/', ''])}{drawn(r.choice([letters, hexadecimal]), r.choice([16, 20, 24, 32, 40]))}{r.choice(['', '_large', '-1024x768'])}.{r.choice(['jpg', 'png', 'webp', 'gif', 'pdf'])}",
        lambda: f"{r.choice(['fixed in', 'see', 'patch', ''])} {site()}/{word()}/{word()}/{r.choice(['commit', 'blob', 'tree', 'raw', 'commits'])}/{drawn(hexadecimal, 40)}{r.choice(['', '/src/' + word() + '.py', '.', '#L10'])}",
    ]
    return [make() for make in kinds for _ in range(per_kind)]
