"""An exact Jaccard self-join on word shingles that uses set relations to avoid redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017):
`index` skips posting list blocks by position, and `answers` derives a set's overlaps from those of a
highly similar set. `join` combines the two.
"""
