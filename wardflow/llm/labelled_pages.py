"""Small labelled pages for training the main-text model.

The pages are written for this purpose; their words mean nothing.  Elements whose
class holds ``main-text`` are the article's text, all others are not; the mark is
removed before the model sees a page.
"""

MARK = "main-text"

_WORDS = ("The council met on Tuesday to discuss the new bridge over the river. Costs have risen since spring, and "
          "several members asked for a second offer. Work may start in autumn if the plan is approved.")
_LONG = f"{_WORDS} {_WORDS} {_WORDS}"
_SHORT = "Work starts in autumn."

PAGES = [
    f"""<body><nav><ul><li><a href=x>Home</a><li><a href=x>News</a><li><a href=x>Sport</a></ul></nav>
    <div class="ad">{_SHORT} Buy now.</div><article><h1 class={MARK}>Bridge plan</h1><p class={MARK}>{_LONG}</p>
    <p class={MARK}>{_SHORT}</p><p class={MARK}>{_WORDS}</p></article><footer>&copy; Town paper {_SHORT}</footer></body>""",
    f"""<body><header><h1>Town paper</h1><p>{_SHORT}</p></header><main><h2 class={MARK}>Bridge</h2>
    <p class={MARK}>{_SHORT}</p><ul><li class={MARK}>{_SHORT}</li><li class={MARK}>Second offer</li></ul>
    <blockquote class={MARK}>{_WORDS}</blockquote><aside><h3>Related</h3><p>{_WORDS}</p></aside></main>
    <section class="comments"><h3>Comments</h3><p>{_WORDS}</p><p>{_SHORT}</p></section><footer><p>{_WORDS}</p></footer></body>""",
    f"""<body><div class="menu"><a href=x>Home</a> <a href=x>About us</a></div><div class="cookie-notice"><p>{_WORDS}</p>
    <button>OK</button></div><div class="content"><h1 class={MARK}>{_SHORT}</h1><div class={MARK}>{_WORDS}</div>
    <p class={MARK}>{_LONG}</p></div><div class="sidebar"><h4>Popular</h4><p>{_WORDS}</p><p><a href=x>{_SHORT}</a></p></div>
    <div class="footer">{_SHORT}</div></body>""",
    f"""<body><article><header><h1 class={MARK}>Bridge</h1></header><p class={MARK}>{_WORDS}</p>
    <div class="advert"><p>{_SHORT}</p></div><p class={MARK}>{_LONG}</p><form><p>{_SHORT}</p><label>Your name</label></form>
    <table><tr><td class={MARK}>Length</td><td class={MARK}>90 m</td></tr></table>
    <div id="comments"><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>{_SHORT}</p></div></div></article>
    <aside class="sidebar"><p>{_WORDS}</p></aside></body>""",
    f"""<body><div role="navigation"><ul><li><a href=x>Start</a></li><li><a href=x>Archive</a></li></ul></div>
    <div id="post" class="post entry"><h2 class={MARK}>{_SHORT}</h2><p class={MARK}>{_WORDS}</p><p class={MARK}>{_WORDS}</p>
    <div class="share">Share this</div><div class="related"><h3>More</h3><a href=x>{_SHORT}</a></div></div>
    <div class="newsletter subscribe"><p>{_WORDS}</p></div><div role="contentinfo"><p>{_SHORT}</p></div></body>""",
    f"""<body><div class="banner notice"><p>{_WORDS}</p></div><p class={MARK}>{_WORDS}</p><p class={MARK}>{_SHORT}</p>
    <p class={MARK}>{_LONG}</p><div class="promo"><p>{_SHORT}</p></div></body>""",
    f"""<body><nav><a href=x>Home</a></nav><article><h1 class={MARK}>Bridge</h1><p class={MARK}>Yes</p><p class={MARK}>90</p>
    <pre class={MARK}>a = 1</pre><p class={MARK}><a href=x>{_WORDS}</a></p><section class="reader-comments"><h2>Readers say</h2>
    <article><p>{_WORDS}</p></article><p>{_SHORT}</p></section></article><footer>{_WORDS}</footer></body>""",
    f"""<body><div class="ads">{_WORDS}</div><article><h1 class={MARK}>{_WORDS}</h1><p class={MARK}>{_WORDS}</p></article>
    <div class="ad">{_LONG}</div><form class="login"><p>{_WORDS}</p></form><footer><ul><li>{_SHORT}</li></ul></footer></body>""",
]
