"""Labelled sample pages for main-text extraction, composed from made-up fragments.

Every text that belongs to an article begins with ``MAIN``.
"""

from __future__ import annotations

from collections.abc import Iterator

MAIN = "¶"

#: What surrounds an article: menus, headers, sidebars, notices, adverts, forms, footers.
AROUND = (
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/a">About us</a></li></ul></nav>',
    '<div class="menu main-menu"><a href="/">Start</a> <a href="/b">Shop</a></div>',
    '<ul class="navigation navbar nav"><li><a href="/x">Topics</a></li><li>More topics</li></ul>',
    '<header><p>The Daily Page</p><a href="/">Front page</a></header>',
    '<div id="header" class="site-header masthead"><h1>My site</h1><p>All about it.</p></div>',
    '<div class="ad">Buy one, get one free.</div>',
    '<div class="ads advert advertisement"><p>The best offers of the week, only here and only today.</p></div>',
    '<div class="banner promo sponsored sponsor"><p>Sponsored: try our partner\'s new phone for a month.</p></div>',
    "<aside><h3>Popular</h3><p>What our readers liked best this week.</p></aside>",
    '<div class="sidebar side widget"><h3>Latest</h3><ul><li><a href="/1">One</a></li><li>Two</li></ul></div>',
    '<div class="sidebar"><p>Two more things that you may want to know.</p></div>',
    '<div class="menu"><p>All that we have, from A to Z.</p></div>',
    '<div class="cookie-notice consent">We use cookies to improve your visit. Read how in our policy.</div>',
    '<div class="notice alert popup modal disclaimer"><p>This site will be closed for repairs on Sunday.</p></div>',
    '<div id="newsletter" class="subscribe signup"><p>Get our best stories by mail every morning.</p></div>',
    '<form action="/s"><label>Search</label><p>Enter a word and press the button.</p><button>Go</button></form>',
    '<div class="login search"><p>Sign in to continue.</p></div>',
    '<div class="breadcrumb breadcrumbs"><a href="/">Home</a> &gt; <a href="/n">News</a></div>',
    "<footer><p>&copy; The Daily Page. All rights reserved.</p></footer>",
    '<div id="footer" class="site-footer copyright"><p>Terms of use and imprint.</p><a href="/c">Contact</a></div>',
)
#: What also stands inside an article's element without belonging to it.
WITHIN = (
    '<section class="comments"><h3>Comments</h3><p>What a good read, thank you for this!</p><p>I disagree.</p></section>',
    '<div id="comments" class="comment-list"><div class="comment"><p>First of all, this is not new.</p></div></div>',
    '<div class="reply replies discussion responses disqus"><p>You are right about the second part, I think.</p></div>',
    '<div class="share social sharing"><a href="/f">Share</a> <a href="/t">Post</a></div>',
    '<div class="related recommended"><h4>Read on</h4><ul><li><a href="/2">Another story</a></li></ul></div>',
    '<div class="ad">Advertisement</div>',
    '<div class="advert promo"><p>Save a lot of money with this simple trick today.</p></div>',
    "<aside><p>Sign up for more stories like this one.</p></aside>",
    '<nav class="pagination pager"><a href="?p=1">Previous</a> <a href="?p=3">Next</a></nav>',
    '<form><p>Leave a comment below.</p><input name="c"><button>Send</button></form>',
    "<footer>Filed under news by the editors.</footer>",
)
#: Elements that hold an article.
HOLDERS = (
    "<article>{}</article>",
    "<main>{}</main>",
    '<main><article class="post">{}</article></main>',
    '<div class="content">{}</div>',
    '<div id="content" class="main"><div class="entry entry-content">{}</div></div>',
    '<section class="story body"><div class="text">{}</div></section>',
    '<div class="article article-body">{}</div>',
    '<article><div class="post-content">{}</div></article>',
    "<div>{}</div>",
    '<div id="wrap">{}</div>',
    '<div class="page"><div class="inner">{}</div></div>',
    "{}",
)
#: Articles, from a few words to several kinds of blocks.
ARTICLES = (
    "<h1>¶A title</h1><p>¶One.</p>",
    "<h1>¶Rain in the north</h1><p>¶It rained all day, and the river rose by a metre before the night.</p><p>¶Yes.</p>",
    "<p>¶No title here, only a long paragraph that goes on about one thing and then about another.</p><p>¶End</p>",
    "<h1>¶How to bake</h1><h2>¶You need</h2><ul><li>¶flour</li><li>¶water and salt</li></ul><p>¶Mix it all well.</p>",
    "<h2>¶A talk</h2><blockquote>¶I never said so.</blockquote><p>¶That is what we heard, <a href='/q'>and more</a>.</p>",
    "<h1>¶Results</h1><table><tr><td>¶Home</td><td>¶2</td></tr></table><pre>¶a b</pre><p>¶WHAT!! A!! GAME!!</p>",
    "<p>¶<a href='/long'>Only a link in this paragraph</a></p><p>¶Word</p><p>¶and another line without a stop</p>",
    "¶Bare text in the element itself, with no paragraph around it.<p>¶Then one.</p>",
)


def sample_pages() -> Iterator[str]:
    """Pages that combine each kind of article and element with changing surroundings."""
    k = 0
    for article in ARTICLES:
        for holder in HOLDERS:
            k += 1
            around = [AROUND[(5 * k + step * 7) % len(AROUND)] for step in range(4)]
            within = [WITHIN[(3 * k + step * 4) % len(WITHIN)] for step in range(k % 3)]
            middle = article.replace("<p>", within.pop() + "<p>", 1) if len(within) > 1 else article
            page = holder.format(middle + "".join(within))
            yield f"<html><body>{around[0]}{around[1]}{page}{around[2]}{around[3]}</body></html>"
