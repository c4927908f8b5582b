"""Jobs for tagged news: bad-news scores, story tables, and tag-based modeling and analysis."""
