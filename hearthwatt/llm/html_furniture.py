"""Keyword heuristics for detecting HTML boilerplate around a page's main content."""

import re
from functools import lru_cache

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo recommended related replies reply "
    "responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar".split()
)
# Class name modifiers that describe an element's contents or topic rather than its purpose.
QUALIFIERS = frozenset("category has no tag with without".split())
# Captions that introduce comments or adverts, in English, German, French and Spanish.
BOILERPLATE_CAPTIONS = frozenset(
    "advertisement,comment,comments,leave a comment,leave a reply,reader comments,sponsored,"
    "anzeige,kommentar,kommentare,commentaire,commentaires,publicité,"
    "comentario,comentarios,publicidad".split(",")
)


@lru_cache(maxsize=1024)
def furniture_signs(tag: str, names: str) -> frozenset[str]:
    """Return the boilerplate markers found in an element's ``tag`` and ``names``."""
    markers = BOILERPLATE_TAGS & {tag}
    for name in names.split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", name)]
        if not QUALIFIERS.intersection(words[:-1]):
            markers |= BOILERPLATE_WORDS.intersection(words)
    return markers


def is_boilerplate_caption(text: str) -> bool:
    """Return whether ``text`` is just a caption such as "Advertisement" or "12 comments"."""
    return text.strip("0123456789 ():").lower() in BOILERPLATE_CAPTIONS
