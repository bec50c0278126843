"""DataFrame transformations that turn raw source text into warehouse rows."""
