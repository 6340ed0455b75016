"""Tags, attribute keywords and phrases that identify article content and boilerplate in HTML."""

import re
from functools import lru_cache

# Tags, and keywords in a class, id, role or custom tag, that identify menus, ads, notices and comments.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social sponsor subscribe toolbar topbar trending widget".split()
)

# Names with these prefixes describe a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has no tag topic with without".split())

# A header whose name includes one of these words contains the article's own title.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Patterns for headings of sections appended to an article and for legal notices, in four languages.
APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)|kommentare?|commentaires?"
    r"|comentarios?|(?:related|more|popular) (?:articles|posts|stories)|you (?:may|might) also like|read next"
    r"|advertisement|anzeige|publicité|publicidad)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
NOTICE_PHRASE = re.compile(
    r"^©|all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|(?:uses?|verwende[nt]|utilis(?:e|ons) des|utiliza(?:mos)?) cookies",
    re.IGNORECASE,
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=4096)
def landmark_of(tag: str, names: str) -> str | None:
    """Return the landmark type ("article" or "main") declared by an element's tag or role, or None."""
    return next(
        (
            kind
            for kind in ("article", "main")
            if tag == kind or f"role:{kind}" in names.split()
        ),
        None,
    )


@lru_cache(maxsize=4096)
def marks_of(tag: str, names: str) -> frozenset[str]:
    """Return the boilerplate markers in an element's ``tag`` and space-separated ``names``."""
    if tag in ("html", "body"):
        return frozenset()
    custom_tag = [tag] if "-" in tag else []
    return (BOILERPLATE_TAGS & {tag}).union(
        *map(_extract_name_markers, [*custom_tag, *names.split()])
    )


def _extract_name_markers(name: str) -> frozenset[str]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if MODIFIER_WORDS.intersection(words[:1]):
        return frozenset()
    markers = BOILERPLATE_WORDS.intersection(words)
    return markers - {"header"} if ARTICLE_WORDS.intersection(words) else markers
