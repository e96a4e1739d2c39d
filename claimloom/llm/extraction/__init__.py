"""Main content extraction for web pages, based on comparing pages from the same site."""
