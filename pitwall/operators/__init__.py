"""Table transformations: staging, dimensions, marts, serving, recaps, data checks."""
