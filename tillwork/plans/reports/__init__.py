"""The seven standard reports, and the views, archives and exports derived from them."""
