"""Reports on posts, traffic and taxonomy terms."""
