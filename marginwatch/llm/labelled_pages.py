"""Page layouts with their main text marked, from which the model of page text learns.

They are made up for training: ``main`` on an element says that its own text belongs to the
article.
"""

PAGES = (
    """<html><head><title>News</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/world">World</a></li></ul></nav>
    <div class="ad">Buy now and save on everything.</div><article main><h1 main>A quiet harbour</h1><p main>The boats came in before the storm, and the <b main>harbour</b> was quiet.</p>
    <p main>By noon, the <a main href="/rain">rain</a> had reached the town, and the streets were empty.</p><ul main><li main>Wind from the west, rising.</li></ul></article>
    <footer>All rights reserved, the publisher.</footer></body></html>""",
    """<html><body><header class="site-header"><div class="logo">The Gazette</div><form><label>Search</label><button>Go</button></form></header>
    <div id="content" main><div class="post" main><h2 main>How bread rises</h2><div class="entry-content" main><p main>Yeast turns sugar into gas, which lifts the dough.</p>
    <blockquote main><p main>Patience is the first ingredient, as every baker says.</p></blockquote><table main><tr main><td main>Flour, 500 grams</td></tr></table></div></div>
    <div class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I tried this at home, and it worked very well for us.</p></div></div></div>
    <aside class="sidebar"><h3>Related</h3><p>Other stories that readers liked this week, chosen for you.</p></aside>
    <div class="footer"><p>Contact, imprint, privacy.</p></div></body></html>""",
    """<html><body><div class="cookie-notice banner"><p>We use cookies to improve this site, please accept them.</p><button>Accept</button></div>
    <div class="menu navigation"><a href="/a">One</a><a href="/b">Two</a></div><main main><section main><h1 main>Old maps</h1><p main>Maps of the coast were drawn by hand, <i main>sheet</i> by <span main>sheet</span>.</p>
    <figure main><figcaption main>A map of the bay, drawn in ink.</figcaption></figure><pre main>scale 1 : 50 000</pre></section></main>
    <section class="comment-list"><ol><li><p>First of all, thank you for this article, it was a pleasure.</p></li></ol></section>
    <div class="newsletter subscribe"><form><p>Get our letter every week, free of charge.</p><input><select><option>Weekly</option></select></form></div></body></html>""",
    """<html><body><div class="breadcrumb"><a href="/">Home</a> <span>Science</span></div><div class="article-body story text" main><h1 main>Snow and light</h1><h2 main>Why it is white</h2>
    <div main>Snow scatters all colours alike, so it looks white to us.</div><dl main><dt main>Albedo</dt><dd main>The share of light that a surface returns.</dd></dl></div>
    <div class="share social"><a href="/s">Share</a></div><div class="promo advert sponsored"><p>Winter tyres, now at half the price, in all sizes.</p></div>
    <div class="related popup modal notice"><p>Your trial ends soon, so renew it today.</p></div></body></html>""",
    """<html main><body main><h1 main>Notes on moss</h1><p main>Moss grows where it is damp, and needs no soil.</p><p main>It has no roots, only threads.</p></body></html>""",
    """<p main>A page can be a single paragraph, with no other markup.</p>""",
)
