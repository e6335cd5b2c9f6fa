"""Synthetic held-out pages modeled on common publishing tools. The starter model is neither trained nor tuned on them."""

from tests.llm.corpus import generate_text

MENU = '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li><li><a href="#">More</a></li></ul>'

# Placeholders: {t} is the title, {hN} are article headings, {pN} are article paragraphs and {xN} are boilerplate text.
TEMPLATES = {
    "manual": """<div class="sphinxsidebar">{menu}</div><div role="main"><section id="user-guide"><h1>{t}</h1><p>{p0}
        <section id="form-validation"><h2>{h0}</h2><p>{p1}<pre>{p2}</pre></section>
        <section id="response-header-fields"><h2>{h1}</h2><p>{p3}</section></section></div><div class="footer">{x0}""",
    "encyclopedia": """<nav>{menu}</nav><main><h1>{t}</h1><div class="parser-output"><p>{p0}
        <h2 id="Early_navigation">{h0}</h2><p>{p1}<p>{p2}<h2 id="Legal_challenges">{h1}</h2><p>{p3}</div></main>
        <footer><p>{x0}</footer>""",
    "journal": """<header>{menu}</header><article><h1>{t}</h1><section id="abstract"><p>{p0}</section>
        <section id="immune-responses"><h2>{h0}</h2><p>{p1}<p>{p2}</section>
        <section id="data-sharing-policy"><h2>{h1}</h2><p>{p3}</section>
        <div class="related-articles">{menu}</div></article><div id="cookie-consent"><p>{x0}</div>""",
    "page builder": """<div class="site-header">{menu}</div><div class="builder-row"><div class="builder-widget">
        <h1>{t}</h1></div><div class="builder-widget"><p>{p0}<p>{p1}</div><div class="builder-widget"><h2>{h0}</h2>
        <p>{p2}<p>{p3}</div></div><div class="site-footer"><div class="builder-widget"><p>{x0}</div></div>""",
    "metered news": """<nav>{menu}</nav><article><h1>{t}</h1><p>{p0}</p><div class="body-text subscription-only">
        <p>{p1}</p><div class="advert-inline"><p>{x0}</div><p>{p2}<p>{p3}</div>
        <section id="comments"><h2>Comments</h2><p>{x1}<p>{x2}</section></article>""",
    "blog": """<div id="masthead">{menu}</div><div class="entry"><h1>{t}</h1><p>{p0}</p><div id="more-4711"><p>{p1}
        <h3><a href="#second">{h0}</a></h3><p>{p2}</div><div class="author-bio"><h4>{h1}</h4><p>{x0}</div></div>
        <div id="sidebar"><h3>Archive</h3>{menu}</div>""".replace(
        "{h1}", "About the author"
    ),
    "static site": """<nav class="toc"><a href="#one">One</a> <a href="#two">Two</a></nav><main><h1>{t}</h1><p>{p0}
        <h2 id="one"><a class="header-anchor" href="#one">{h0}</a></h2><p>{p1}
        <h2 id="top-level-await"><a href="/post#two">{h1}</a></h2><p>{p2}</main><footer>{x0}</footer>""",
    "magazine": """<header>{menu}</header><article><h1>{t}</h1><p>{p0}<p>{p1}</p>
        <section class="newsletter-signup"><h3>Stay in touch</h3><p>{x0}</section>
        <div id="market-share-grows"><h2>{h0}</h2><p>{p2}</div><div id="sponsored-content"><p>{x1}</div><p>{p3}
        <div id="reader-comments"><div><b>Sam</b><p>{x2}</div><div><b>Kim</b><p>{x0}</div></div></article>""",
}


def generate_unseen_page(name, seed):
    """Render a template with seeded text and return the HTML and its main content blocks in document order."""
    template = TEMPLATES[name]
    word_counts = {"t": 6, "h0": 3, "h1": 2}
    word_counts |= {
        f"{kind}{n}": 12 + (seed * 7 + n * 13) % 50 for kind in "px" for n in range(4)
    }
    texts = {
        key: generate_text(f"{seed}{key}", n).capitalize() + "." * (n > 6)
        for key, n in word_counts.items()
    }
    content_positions = sorted(
        (template.index(f"{{{key}}}"), key)
        for key in texts
        if f"{{{key}}}" in template and key[0] != "x"
    )
    return template.format(menu=MENU, **texts), [
        texts[key] for _, key in content_positions
    ]
