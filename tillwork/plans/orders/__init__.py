"""Order lifecycle: admission, updates, billing, the post-billing freeze, deletion and renumbering."""
