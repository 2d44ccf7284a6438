-- A sheet row's four subject ids, looked up in a relation named subjects.
(SELECT min(subject_id) FROM subjects WHERE exam_code = 'ea' AND subject_name = subiect_ea) AS subject_ea_id,
(SELECT min(subject_id) FROM subjects WHERE exam_code = 'eb' AND subject_name = subiect_eb) AS subject_eb_id,
(SELECT min(subject_id) FROM subjects WHERE exam_code = 'ec' AND subject_name = subiect_ec) AS subject_ec_id,
(SELECT min(subject_id) FROM subjects WHERE exam_code = 'ed' AND subject_name = subiect_ed) AS subject_ed_id
