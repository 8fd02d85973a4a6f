"""Small labelled web pages from which the main-text model is trained.

The pages are made up and stand for common layouts. An element with ``data-main``
holds main text, or is part of it; ``data-main="0"`` marks something inside it
that is not. Class names list the words that such elements go by.
"""

PAGES = [
    """<body><header class="site-header top masthead"><a class="logo brand" href="/">Paper</a></header>
    <nav class="menu navigation navbar"><ul class="menu-items"><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav>
    <div class="ad ads advert advertisement banner">Buy now.</div>
    <main><article data-main class="article post story"><h1>Title</h1><p>First words of the text.</p><p>More text.</p>
    <h2>Part</h2><p>Text with a <a href="/x">link</a> inside.</p><ul><li>One point.</li><li>Another.</li></ul>
    <blockquote><p>Quoted.</p></blockquote><aside data-main="0" class="related promo"><p>Read also</p><a href="/y">Other story</a></aside>
    <div data-main="0" class="ad sponsored sponsor">Sponsored words.</div><p>Last words.</p></article></main>
    <aside class="sidebar side widget"><h3>Popular</h3><ul><li><a href="/c">Most read</a></li></ul></aside>
    <section class="comments discussion responses" id="comments"><h2>Comments</h2><div class="comment reply"><p>I agree with this.</p></div>
    <div class="comment reply"><p>Nice article, thanks.</p></div></section>
    <footer class="footer copyright"><p>All rights.</p><a href="/d">Imprint</a></footer></body>""",
    """<body><div class="cookie cookies consent notice banner gdpr" role="alertdialog"><p>We use cookies.</p><button>Accept</button></div>
    <div id="header" class="header"><h1>Site name</h1><p>Its motto.</p></div><div id="menu" class="menu nav"><a href="/">Home</a></div>
    <div id="wrapper" class="container page wrapper"><div id="content" data-main class="content main entry"><h2>Title</h2><div class="text body"><p>Text.</p><p>Text, again.</p>
    <table><tr><th>Head</th><td>Cell</td></tr></table><pre>code</pre><figure><figcaption>Caption.</figcaption></figure></div>
    <form data-main="0" class="newsletter subscribe signup form"><label>Mail</label><p>Subscribe to our letter.</p></form>
    <div data-main="0" class="share social tags meta">Share this</div></div>
    <div id="sidebar" class="sidebar right column"><p>About me.</p></div></div>
    <div id="disqus_thread" class="comments thread"><ol class="comment-list"><li class="comment"><p>First!</p></li></ol></div>
    <div id="footer" class="footer bottom"><p>Contact us.</p></div></body>""",
    """<body><header role="banner"><p>Welcome.</p></header><nav role="navigation"><a href="/">Start</a></nav>
    <div class="breadcrumbs breadcrumb"><a href="/">Home</a> News</div><div class="notice alert warning message notification">Site closed on Monday.</div>
    <section data-main class="section article-body"><article><header><h1>Title</h1></header><p>Body text.</p><h3>Smaller</h3><p>Body text.</p>
    <dl><dt>Term</dt><dd>Meaning.</dd></dl></article></section>
    <div class="popup modal overlay subscribe">Join today.</div><form class="search login"><label>Find</label><select><option>All</option></select><textarea>Words</textarea></form>
    <aside role="complementary"><p>Advert text.</p></aside><div class="user-comments reader comment"><h3>What readers say</h3><p>Not true.</p></div>
    <footer role="contentinfo">2020 Company</footer></body>""",
    """<body><nav><ul><li><a href="/a">a</a></li></ul></nav><div class="ad">Advert.</div>
    <article data-main><h1>Title</h1><p>Text.</p><p>More.</p><div><p>Text in a box.</p></div></article>
    <aside><h2>More</h2><p>Side words.</p></aside><section class="comments"><p>A comment.</p></section><form><p>Write to us.</p></form><footer>End.</footer></body>""",
    """<body><div class="top-bar"><a href="/">Home</a></div><header><h1>Site name</h1><h2>Its motto</h2></header><div data-main class="post single"><h1>Title</h1><p>Text.</p><p>Text.</p><p>Text.</p></div>
    <div class="recommended related more"><h4>You may like</h4><p>Another page.</p></div><div class="legal disclaimer terms">Terms apply.</div></body>""",
    """<body><header><h1>Site name</h1><p>Its motto.</p></header><main data-main id="main"><h1>Title</h1><p>Text.</p><p>Text.</p><section><h2>Part</h2><p>Text.</p></section></main><footer><p>End.</p></footer></body>""",
    """<body><header><h1>Site name</h1></header><div data-main id="main"><h1>Title</h1><p>Text.</p><p>Text.</p><div><p>Text.</p></div></div>
    <div class="sidebar"><p>Side words.</p></div><div class="comments"><p>A comment.</p></div><div class="footer">End.</div></body>""",
    """<body data-main><h1>Title</h1><p>Text of a plain page.</p><p>Text.</p><p>Text.</p><footer data-main="0">End.</footer></body>""",
]
