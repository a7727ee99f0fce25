"""DataFrame transformations that turn posts into counts, trends and search results."""
