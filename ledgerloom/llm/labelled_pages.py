"""Made-up web pages from which the main-text model is trained."""

#: One page per line; ``data-main`` marks the element that holds the main text, ``data-other`` one inside it that does not belong to it.
PAGES = """
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav></header><article data-main><h1>One two three words.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that.</p><p>Three words make a sentence of the story that people come to.</p><p><b>Make a sentence of the story that people.</b></p></article><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav></header><main data-main><article class="post"><h1 class="title">Two three words make.</h1><div class="entry-content"><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><h2>Two three words make.</h2><p>Three words make a sentence of the story that people come to read on this. <a href="/s">source</a></p><ul><li>Two three words make.</li><li>Two three words make.</li></ul></div></article></main><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav></header><div class="wrapper container"><div class="content article-body" data-main><h1>Three words make a.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p><blockquote>Three words make a sentence of the story that people come to read on this page today one.</blockquote><p>Make a sentence of the story that people.</p></div></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav></header><div id="main"><div class="story text" data-main><h2>Words make a sentence.</h2>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.<br>Three words make a sentence of the story that people come to read on this page today one two three words.<p>Make a sentence of the story that people.</p><table><tr><td>Words make a sentence.</td><td>Words make a sentence.</td></tr></table></div></div><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><nav><ul><li><a href="/a">News</a></li><li><a href="/b">About</a></li></ul></nav><div class="ad">Buy now and save.</div><article data-main><h1>Make a sentence of.</h1><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.</p><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence.</p><p><b>Make a sentence of the story that people.</b></p></article><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><nav><ul><li><a href="/a">News</a></li><li><a href="/b">About</a></li></ul></nav><div class="ad">Buy now and save.</div><main data-main><article class="post"><h1 class="title">One two three words.</h1><div class="entry-content"><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p><h2>One two three words.</h2><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story. <a href="/s">source</a></p><ul><li>One two three words.</li><li>One two three words.</li></ul></div></article></main><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><nav><ul><li><a href="/a">News</a></li><li><a href="/b">About</a></li></ul></nav><div class="ad">Buy now and save.</div><div class="wrapper container"><div class="content article-body" data-main><h1>Two three words make.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read.</p><blockquote>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.</blockquote><p>Make a sentence of the story that people.</p></div></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><nav><ul><li><a href="/a">News</a></li><li><a href="/b">About</a></li></ul></nav><div class="ad">Buy now and save.</div><div id="main"><div class="story text" data-main><h2>Three words make a.</h2>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words.<br>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.<p>Make a sentence of the story that people.</p><table><tr><td>Three words make a.</td><td>Three words make a.</td></tr></table></div></div><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><div id="cookie-notice" class="notice banner" role="alert"><p>We use cookies on this site.</p></div><div class="topbar"><a href="/">Start</a></div><article data-main><h1>Words make a sentence.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><p><b>Make a sentence of the story that people.</b></p></article><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><div id="cookie-notice" class="notice banner" role="alert"><p>We use cookies on this site.</p></div><div class="topbar"><a href="/">Start</a></div><main data-main><article class="post"><h1 class="title">Make a sentence of.</h1><div class="entry-content"><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this.</p><h2>Make a sentence of.</h2><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three. <a href="/s">source</a></p><ul><li>Make a sentence of.</li><li>Make a sentence of.</li></ul></div></article></main><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><div id="cookie-notice" class="notice banner" role="alert"><p>We use cookies on this site.</p></div><div class="topbar"><a href="/">Start</a></div><div class="wrapper container"><div class="content article-body" data-main><h1>One two three words.</h1><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a.</p><blockquote>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a.</blockquote><p>Make a sentence of the story that people.</p></div></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><div id="cookie-notice" class="notice banner" role="alert"><p>We use cookies on this site.</p></div><div class="topbar"><a href="/">Start</a></div><div id="main"><div class="story text" data-main><h2>Two three words make.</h2>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to.<br>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the.<p>Make a sentence of the story that people.</p><table><tr><td>Two three words make.</td><td>Two three words make.</td></tr></table></div></div><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><div class="navbar"><a href="/x">One</a><a href="/y">Two</a></div><div class="promo sponsored advert">Special offer this week only for you.</div><article data-main><h1>Three words make a.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><p><b>Make a sentence of the story that people.</b></p></article><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><div class="navbar"><a href="/x">One</a><a href="/y">Two</a></div><div class="promo sponsored advert">Special offer this week only for you.</div><main data-main><article class="post"><h1 class="title">Words make a sentence.</h1><div class="entry-content"><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p><h2>Words make a sentence.</h2><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read. <a href="/s">source</a></p><ul><li>Words make a sentence.</li><li>Words make a sentence.</li></ul></div></article></main><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><div class="navbar"><a href="/x">One</a><a href="/y">Two</a></div><div class="promo sponsored advert">Special offer this week only for you.</div><div class="wrapper container"><div class="content article-body" data-main><h1>Make a sentence of.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p><blockquote>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page.</blockquote><p>Make a sentence of the story that people.</p></div></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></body></html>
<html><body><div class="navbar"><a href="/x">One</a><a href="/y">Two</a></div><div class="promo sponsored advert">Special offer this week only for you.</div><div id="main"><div class="story text" data-main><h2>One two three words.</h2>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.<br>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.<p>Make a sentence of the story that people.</p><table><tr><td>One two three words.</td><td>One two three words.</td></tr></table></div></div><div class="related widget"><a href="/q">More from us</a></div><div class="newsletter subscribe"><p>Sign up for our letter.</p></div><div class="footer">Imprint <a href="/i">Legal</a></div></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>One two three words.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.</p><p>Words make a sentence of the story that people come to read on this page today one two three words make a.</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p></article><section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p class="comment-author">Reader 0</p><p>One two three words make a sentence of the.</p></div><div class="comment"><p class="comment-author">Reader 1</p><p>Two three words make a sentence of the story that people come to read on this.</p></div><div class="comment"><p class="comment-author">Reader 2</p><p>Three words make a sentence of the story that people come to read on this page today one two three words make a.</p></div><form class="comment-form"><label>Your comment</label><textarea></textarea></form></section><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Two three words make.</h1><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words.</p><p>Make a sentence of the story that people come to read on this page today one two three words make a sentence.</p><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the.</p><div class="comments" data-other><h3>Comments</h3><ul class="comment-list"><li class="comment"><b>Reader 0</b><p>Two three words make a sentence of the story that people come.</p></li><li class="comment"><b>Reader 1</b><p>Three words make a sentence of the story that people come to read on this page today one two three words.</p></li><li class="comment"><b>Reader 2</b><p>Words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to.</p></li></ul></div></article><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content article-body" data-main><h1>Three words make a.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a.</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of.</p><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p></div><div id="comments" class="comments-area"><h3>Responses</h3><ol><li class="comment"><article class="comment-body"><p>Three words make a sentence of the story that people come to read on this.</p><p>Three words make a sentence of the story.</p></article></li><li class="comment"><article class="comment-body"><p>Words make a sentence of the story that people come to read on this page today one two three words make a sentence.</p><p>Three words make a sentence of the story.</p></article></li><li class="comment"><article class="comment-body"><p>Make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p><p>Three words make a sentence of the story.</p></article></li></ol></div><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content article-body" data-main><h1>Words make a sentence.</h1><p>Words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the.</p><p>The story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that.</p><section class="comments" id="comments" data-other><h2>Comments</h2><div class="comment"><p class="comment-author">Reader 0</p><p>Words make a sentence of the story that people.</p></div><div class="comment"><p class="comment-author">Reader 1</p><p>Make a sentence of the story that people come to read on this page today one.</p></div><div class="comment"><p class="comment-author">Reader 2</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the.</p></div><form class="comment-form"><label>Your comment</label><textarea></textarea></form></section></div><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><main data-main><h1>Make a sentence of.</h1><p>Make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p><p>Of the story that people come to read on this page today one two three words make a sentence of the story.</p><p>Story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p></main><div class="comments"><h3>Comments</h3><ul class="comment-list"><li class="comment"><b>Reader 0</b><p>Make a sentence of the story that people come to read on.</p></li><li class="comment"><b>Reader 1</b><p>A sentence of the story that people come to read on this page today one two three words make a sentence.</p></li><li class="comment"><b>Reader 2</b><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this.</p></li></ul></div><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><main data-main><h1>A sentence of the.</h1><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><p>The story that people come to read on this page today one two three words make a sentence of the story that.</p><p>That people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.</p><div id="comments" class="comments-area" data-other><h3>Responses</h3><ol><li class="comment"><article class="comment-body"><p>A sentence of the story that people come to read on this page today one.</p><p>A sentence of the story that people come.</p></article></li><li class="comment"><article class="comment-body"><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p><p>A sentence of the story that people come.</p></article></li><li class="comment"><article class="comment-body"><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><p>A sentence of the story that people come.</p></article></li></ol></div></main><footer><p>Copyright 2020</p></footer></body></html>
<html><body><form method="post" action="/page" id="page"><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>One two three words.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.</p><p>Words make a sentence of the story that people come to read on this page today one two three words make a.</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p></article><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></form></body></html>
<html><body><form method="post" action="/page" id="page"><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content" data-main><h1>Two three words make.</h1><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words.</p><p>Make a sentence of the story that people come to read on this page today one two three words make a sentence.</p><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the.</p></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></form></body></html>
<html><body><form method="post" action="/page" id="page"><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div id="main"><div class="story text" data-main><h1>Three words make a.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a.</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of.</p><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p></div></div><aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Another story</a></li></ul></aside><footer><p>Copyright 2020</p></footer></form></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><form class="search"><label>Search this site</label><input></form><article data-main><h1>Of the story that.</h1><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p><p>That people come to read on this page today one two three words make a sentence of the story that people come.</p><p>Come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read.</p></article><form class="newsletter subscribe"><p>Sign up for our letter.</p><label>Your address</label><input></form><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><form class="search"><label>Search this site</label><input></form><article data-main><h1>The story that people.</h1><p>The story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page.</p><p>People come to read on this page today one two three words make a sentence of the story that people come to.</p><p>To read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p></article><form class="newsletter subscribe"><p>Sign up for our letter.</p><label>Your address</label><input></form><footer><p>Copyright 2020</p></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story a.</h1><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three.</p><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p><p>Story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><section class="sources"><h2>Sources</h2><ul><li><a href="/r0">One two three words make a</a></li><li><a href="/r1">Two three words make a sentence</a></li><li><a href="/r2">Three words make a sentence of</a></li><li><a href="/r3">Words make a sentence of the</a></li><li><a href="/r4">Make a sentence of the story</a></li></ul></section></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><main data-main><h1>Story b.</h1><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words.</p><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the.</p><p>That people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.</p><div class="references"><h2>Sources</h2><ol><li><a href="/r0">Two three words make a sentence</a></li><li><a href="/r1">Three words make a sentence of</a></li><li><a href="/r2">Words make a sentence of the</a></li><li><a href="/r3">Make a sentence of the story</a></li><li><a href="/r4">A sentence of the story that</a></li><li><a href="/r5">Sentence of the story that people</a></li></ol></div></main><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content article-body" data-main><h1>Story c.</h1><p>Three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make.</p><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p><p>People come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to.</p><h2>Sources</h2><ul><li><a href="/r0">Three words make a sentence of</a></li><li><a href="/r1">Words make a sentence of the</a></li><li><a href="/r2">Make a sentence of the story</a></li><li><a href="/r3">A sentence of the story that</a></li><li><a href="/r4">Sentence of the story that people</a></li><li><a href="/r5">Of the story that people come</a></li><li><a href="/r6">The story that people come to</a></li></ul><div class="related" data-other><h3>More</h3><ul><li><a href="/r0">Three words make a sentence of</a></li><li><a href="/r1">Words make a sentence of the</a></li><li><a href="/r2">Make a sentence of the story</a></li></ul></div></div><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story d.</h1><p>Words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a.</p><p>The story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that.</p><p>Come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read.</p><div id="links"><h2>Sources</h2><ul><li><a href="/r0">Words make a sentence of the</a></li><li><a href="/r1">Make a sentence of the story</a></li><li><a href="/r2">A sentence of the story that</a></li><li><a href="/r3">Sentence of the story that people</a></li><li><a href="/r4">Of the story that people come</a></li></ul></div></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story e.</h1><p>Make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence.</p><p>Story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><p>To read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p><section class="sources"><h2>Sources</h2><ol><li><a href="/r0">Make a sentence of the story</a></li><li><a href="/r1">A sentence of the story that</a></li><li><a href="/r2">Sentence of the story that people</a></li><li><a href="/r3">Of the story that people come</a></li><li><a href="/r4">The story that people come to</a></li><li><a href="/r5">Story that people come to read</a></li></ol></section></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><main data-main><h1>Story f.</h1><p>A sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of.</p><p>That people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.</p><p>Read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this.</p><div class="references"><h2>Sources</h2><ul><li><a href="/r0">A sentence of the story that</a></li><li><a href="/r1">Sentence of the story that people</a></li><li><a href="/r2">Of the story that people come</a></li><li><a href="/r3">The story that people come to</a></li><li><a href="/r4">Story that people come to read</a></li><li><a href="/r5">That people come to read on</a></li><li><a href="/r6">People come to read on this</a></li></ul></div></main><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content article-body" data-main><h1>Story g.</h1><p>Sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the.</p><p>People come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to.</p><p>On this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page.</p><h2>Sources</h2><ul><li><a href="/r0">Sentence of the story that people</a></li><li><a href="/r1">Of the story that people come</a></li><li><a href="/r2">The story that people come to</a></li><li><a href="/r3">Story that people come to read</a></li><li><a href="/r4">That people come to read on</a></li></ul></div><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story h.</h1><p>Of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story.</p><p>Come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read.</p><p>This page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><div id="links"><h2>Sources</h2><ol><li><a href="/r0">Of the story that people come</a></li><li><a href="/r1">The story that people come to</a></li><li><a href="/r2">Story that people come to read</a></li><li><a href="/r3">That people come to read on</a></li><li><a href="/r4">People come to read on this</a></li><li><a href="/r5">Come to read on this page</a></li></ol></div><div class="related" data-other><h3>More</h3><ul><li><a href="/r0">Three words make a sentence of</a></li><li><a href="/r1">Words make a sentence of the</a></li><li><a href="/r2">Make a sentence of the story</a></li></ul></div></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story i.</h1><p>The story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that.</p><p>To read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on.</p><p>Page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one.</p><div class="references"><h2>Sources</h2><ul><li><a href="/r0">The story that people come to</a></li><li><a href="/r1">Story that people come to read</a></li><li><a href="/r2">That people come to read on</a></li><li><a href="/r3">People come to read on this</a></li><li><a href="/r4">Come to read on this page</a></li><li><a href="/r5">To read on this page today</a></li><li><a href="/r6">Read on this page today one</a></li></ul></div></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><main data-main><h1>Story j.</h1><p>Story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people.</p><p>Read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this.</p><p>Today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two.</p><h2>Sources</h2><ul><li><a href="/r0">Story that people come to read</a></li><li><a href="/r1">That people come to read on</a></li><li><a href="/r2">People come to read on this</a></li><li><a href="/r3">Come to read on this page</a></li><li><a href="/r4">To read on this page today</a></li></ul></main><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><div class="content article-body" data-main><h1>Story k.</h1><p>That people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come.</p><p>On this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page.</p><p>One two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three.</p><div id="links"><h2>Sources</h2><ol><li><a href="/r0">That people come to read on</a></li><li><a href="/r1">People come to read on this</a></li><li><a href="/r2">Come to read on this page</a></li><li><a href="/r3">To read on this page today</a></li><li><a href="/r4">Read on this page today one</a></li><li><a href="/r5">On this page today one two</a></li></ol></div></div><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
<html><body><header class="site-header"><div class="logo">Daily</div><nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav></header><article data-main><h1>Story l.</h1><p>People come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to.</p><p>This page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today.</p><p>Two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words make a sentence of the story that people come to read on this page today one two three words.</p><section class="sources"><h2>Sources</h2><ul><li><a href="/r0">People come to read on this</a></li><li><a href="/r1">Come to read on this page</a></li><li><a href="/r2">To read on this page today</a></li><li><a href="/r3">Read on this page today one</a></li><li><a href="/r4">On this page today one two</a></li><li><a href="/r5">This page today one two three</a></li><li><a href="/r6">Page today one two three words</a></li></ul></section></article><footer class="footer"><a href="/i">Imprint</a></footer></body></html>
""".strip().split("\n")
