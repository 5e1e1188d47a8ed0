"""Reports and jobs for blog posts, authors and marketing campaigns."""
