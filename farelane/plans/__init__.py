"""Reports and analyses, implemented as DataFrame transformations that do not write their results."""
