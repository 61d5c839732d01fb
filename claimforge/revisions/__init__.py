"""Jobs for claims that are added or restated after an extract was published."""
